"""Label text to integer, as training reads the hand-labelled file."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pillarlens.functions.text import WHITESPACE

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def label_to_int(label: str | Column) -> Column:
    """Surrounding white space ignored, read as a decimal number and truncated toward zero.

    '1', '1.0' and ' 1' give 1; '2' gives 2; 'pos', '' and null give null. Going through double
    means '1.0' gives 1, where a direct integer cast would give null. Never raises."""
    c = F.col(label) if isinstance(label, str) else label
    bare = F.regexp_replace(c, "^[" + WHITESPACE + "]+|[" + WHITESPACE + "]+$", "")
    number = F.when(bare.rlike(DECIMAL_PATTERN), bare.try_cast("double"))
    return number.try_cast("int")

"""pillarlens: monthly environmental, social and governance (E/S/G) signals from company news, on Spark.

The library turns stored search pages into articles, cleans and deduplicates them, reduces their text to
nouns, classifies each article as positive or negative with hashed TF-IDF features and multinomial Naive
Bayes, and counts E, S and G keyword occurrences per company, month and sentiment. Every step is a
DataFrame operation that handles all companies and months in one plan.

Subpackages:

* ``functions``  column expressions (tokens, hash buckets, months, labels, URLs)
* ``operators``  DataFrame -> DataFrame building blocks
* ``sources``    table, CSV and keyed-cell readers and writers
* ``plans``      end-to-end jobs over a folder of tables
* ``streaming``  Structured Streaming versions of the intake and scoring jobs
"""

__version__ = "0.1.0"

"""Signals in monthly counters: lasting trends and months that stand out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pillarlens.schemas import COUNTERS

# Quantile of the standard normal distribution that a trend must pass on either side: one in twenty by chance.
SIGNIFICANT = 1.96
SPIKE_MONTHS = 12


def monthly_long(scores: DataFrame) -> DataFrame:
    """(corp, time, pillar, sentiment, n): one row per counter of each score row; sentiment 1 for positive news, 0 for negative."""
    each = F.array(*[
        F.struct(F.lit(c[0].upper()).alias("pillar"), F.lit(int(c[1] == "g")).alias("sentiment"), F.col(c).alias("n")) for c in COUNTERS
    ])
    return scores.select("corp", F.concat("year", "month").alias("time"), F.inline(each))


def trends(long: DataFrame) -> DataFrame:
    """Per (corp, pillar, sentiment): a rank test for a trend over all months (Mann-Kendall) and the median slope (Theil-Sen).

    long has one row per month. Ranks make the test indifferent to how large a counter is and to single extreme months.
    A series has as many values as there are months, so it fits in one array whatever the number of companies; all
    pairs of its months are compared there."""
    series = long.groupBy("corp", "pillar", "sentiment").agg(F.array_sort(F.collect_list(F.struct("time", "n"))).alias("m"))
    series = series.select("corp", "pillar", "sentiment", F.transform("m", lambda m: m["n"]).alias("v"))
    later = lambda value, i: F.transform(F.slice("v", i + 2, F.size("v")), lambda w, j: F.struct((w - value).alias("d"), (j + 1).alias("months")))
    compared = series.withColumn("pairs", F.flatten(F.transform("v", later)))
    size = F.size("v")
    ties = F.transform(F.array_distinct("v"), lambda x: F.size(F.filter("v", lambda y: y == x)).cast("long"))
    tied = F.aggregate(ties, F.lit(0).cast("long"), lambda a, t: a + t * (t - 1) * (2 * t + 5))
    tested = compared.select(
        "corp", "pillar", "sentiment", F.aggregate("pairs", F.lit(0).cast("long"), lambda a, p: a + F.signum(p["d"]).cast("long")).alias("s"),
        ((size * (size - 1) * (2 * size + 5) - tied) / 18).alias("var"), F.array_sort(F.transform("pairs", lambda p: p["d"] / p["months"])).alias("slopes"),
    )
    middle = (F.get("slopes", F.floor((F.size("slopes") - 1) / 2).cast("int")) + F.get("slopes", F.floor(F.size("slopes") / 2).cast("int"))) / 2
    z = F.when(F.col("s") == 0, 0.0).otherwise((F.col("s") - F.signum("s")) / F.sqrt("var"))
    trend = F.when(F.col("z") > SIGNIFICANT, "rising").when(F.col("z") < -SIGNIFICANT, "falling").otherwise("none")
    return tested.withColumn("z", z).select("corp", "pillar", "sentiment", "s", "z", F.coalesce(middle, F.lit(0.0)).alias("slope"), trend.alias("trend"))


def spikes(long: DataFrame, months: int = SPIKE_MONTHS, deviations: int = 3) -> DataFrame:
    """Months whose n lies more than `deviations` standard deviations above the mean of the `months` months before.

    Compared in whole numbers, so that equal months never differ by rounding. Months without so many before them are
    not judged. A series is as long as the calendar, so one task sorts a company's few counters, not its news."""
    before = Window.partitionBy("corp", "pillar", "sentiment").orderBy("time").rowsBetween(-months, -1)
    n = F.col("n")
    seen = long.withColumns({"k": F.count("*").over(before), "s": F.sum("n").over(before), "q": F.sum(n * n).over(before)}).where(F.col("k") == months)
    above, spread = months * n - F.col("s"), months * F.col("q") - F.col("s") * F.col("s")
    found = seen.where((above > 0) & (above * above > deviations * deviations * spread))
    return found.select("corp", "time", "pillar", "sentiment", "n", (F.col("s") / months).alias("mean_before"), (F.sqrt(spread) / months).alias("sd_before"))

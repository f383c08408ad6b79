"""Jobs that read the monthly scores for what deserves attention: trends and spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pillarlens.operators import signals
from pillarlens.plans import backfill


def score_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each company's counters really rise or fall over the scored months, and by how much a month."""
    return signals.trends(signals.monthly_long(backfill.backfill_scores(spark, data_dir)))


def score_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company months with far more keywords of a pillar and sentiment than in the year before."""
    return signals.spikes(signals.monthly_long(backfill.backfill_scores(spark, data_dir)))


_LONG = f"""
WITH scored AS ({backfill.BACKFILL_SCORES_SQL}),
m AS (SELECT corp, year || month AS time, upper(substr(k, 1, 1)) AS pillar, (CASE WHEN substr(k, 2, 1) = 'g' THEN 1 ELSE 0 END)::INTEGER AS sentiment, n::BIGINT AS n
      FROM (UNPIVOT scored ON eg, eb, sg, sb, gg, gb INTO NAME k VALUE n))
"""

SCORE_TRENDS_SQL = _LONG + """,
i AS (SELECT *, row_number() OVER (PARTITION BY corp, pillar, sentiment ORDER BY time) AS at FROM m),
p AS (SELECT a.corp, a.pillar, a.sentiment, sum(sign(b.n - a.n))::BIGINT AS s, median((b.n - a.n) / (b.at - a.at)) AS slope
      FROM i a JOIN i b ON a.corp = b.corp AND a.pillar = b.pillar AND a.sentiment = b.sentiment AND a.at < b.at GROUP BY ALL),
t AS (SELECT corp, pillar, sentiment, sum(t * (t - 1) * (2 * t + 5)) AS tied FROM (SELECT corp, pillar, sentiment, n, count(*) AS t FROM m GROUP BY ALL) GROUP BY ALL),
z AS (SELECT p.*, CASE WHEN s = 0 THEN 0.0 ELSE (s - sign(s)) / sqrt((82 * 81 * 169 - tied) / 18.0) END AS z FROM p JOIN t USING (corp, pillar, sentiment))
SELECT corp, pillar, sentiment, s, z, slope, CASE WHEN z > 1.96 THEN 'rising' WHEN z < -1.96 THEN 'falling' ELSE 'none' END AS trend FROM z
"""

SCORE_SPIKES_SQL = _LONG + """,
w AS (SELECT *, count(*) OVER b AS k, sum(n) OVER b AS s, sum(n * n) OVER b AS q FROM m
      WINDOW b AS (PARTITION BY corp, pillar, sentiment ORDER BY time ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
SELECT corp, time, pillar, sentiment, n, s / 12 AS mean_before, sqrt(12 * q - s * s) / 12 AS sd_before
FROM w WHERE k = 12 AND 12 * n > s AND (12 * n - s) * (12 * n - s) > 9 * (12 * q - s * s)
"""

"""Column profiling in one pass: kurtosis, the scaling decision, summary statistics
and approximate quantiles.

Every statistic of every column comes out of a single ``agg`` (partial aggregation
on each executor, one small final merge) and is then unpivoted to one row per
column, instead of one scan per column and statistic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.functions.stats import corrected_kurtosis, outside
from ridgeline.operators import bank

LOWER = -2.0
UPPER = 2.0
QUANTILE_PROBABILITIES = [0.01, 0.25, 0.5, 0.75, 0.99]


def _unpivot(wide: DataFrame, columns: Sequence[str], stats: Sequence[str]) -> DataFrame:
    """Turn ``<column>__<stat>`` fields of a one-row frame into one row per column."""
    entries = F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(i).alias("position"),
                 *[F.col(f"{c}__{s}").alias(s) for s in stats])
        for i, c in enumerate(columns)])
    return wide.select(F.inline(entries))


def column_kurtosis(contacts: DataFrame, columns: Sequence[str] = bank.NUMERIC) -> DataFrame:
    """Bias-corrected excess kurtosis per column over distinct rows, nulls skipped."""
    rows = bank.distinct_rows(contacts)
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__n"), corrected_kurtosis(c).alias(f"{c}__kurtosis")]
    return _unpivot(rows.agg(*aggs), columns, ["n", "kurtosis"]).select("column", "n", "kurtosis")


def features_to_scale(contacts: DataFrame, columns: Sequence[str] = bank.NUMERIC,
                      lower: float = LOWER, upper: float = UPPER) -> DataFrame:
    """Mark a column for scaling when its kurtosis lies strictly outside [lower, upper]."""
    rows = bank.distinct_rows(contacts)
    wide = rows.agg(*[corrected_kurtosis(c).alias(f"{c}__kurtosis") for c in columns])
    return _unpivot(wide, columns, ["kurtosis"]).select(
        "column", F.col("position").cast("int").alias("position"), "kurtosis",
        outside(F.col("kurtosis"), lower, upper).alias("scale"))


def profile_numeric_columns(contacts: DataFrame,
                            columns: Sequence[str] = bank.INTEGER_COLUMNS,
                            lower: float = LOWER, upper: float = UPPER) -> DataFrame:
    """Rows, nulls, range, mean, sample standard deviation, kurtosis and the scaling
    decision of every integer column, from one aggregate over distinct rows."""
    rows = bank.distinct_rows(contacts)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        x = F.col(c)
        aggs += [
            F.count_if(x.isNull()).alias(f"{c}__nulls"),
            F.min(x).cast("bigint").alias(f"{c}__min"),
            F.max(x).cast("bigint").alias(f"{c}__max"),
            F.avg(x.cast("double")).alias(f"{c}__mean"),
            F.when(F.count(x) >= 2, F.stddev_samp(x.cast("double"))).alias(f"{c}__stddev"),
            corrected_kurtosis(c).alias(f"{c}__kurtosis"),
        ]
    wide = rows.agg(*aggs)
    stats = ["nulls", "min", "max", "mean", "stddev", "kurtosis"]
    long = _unpivot(wide.select("*", *[F.col("rows").alias(f"{c}__rows") for c in columns]),
                    columns, ["rows"] + stats)
    return long.select("column", "rows", F.col("nulls").cast("bigint").alias("nulls"), "min", "max",
                       "mean", "stddev", "kurtosis",
                       outside(F.col("kurtosis"), lower, upper).alias("scale"))


def approx_numeric_quantiles(contacts: DataFrame, columns: Sequence[str] = bank.NUMERIC,
                             probabilities: Sequence[float] = tuple(QUANTILE_PROBABILITIES),
                             accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per column (Greenwald-Khanna sketches merged across
    executors); the rank error is at most n / accuracy, well inside 1% of n."""
    rows = bank.distinct_rows(contacts)
    probs = [float(p) for p in probabilities]
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__n"),
                 F.percentile_approx(F.col(c), probs, accuracy).alias(f"{c}__values")]
    long = _unpivot(rows.agg(*aggs), columns, ["n", "values"])
    return long.select(
        "column", "n", F.posexplode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"),
                                                 F.col("values").alias("v"))).alias("i", "pv")) \
        .select("column", F.col("pv.p").alias("p"), "n", F.col("pv.v").cast("bigint").alias("value"))


COLUMN_KURTOSIS_SQL = """
WITH d AS (SELECT DISTINCT * FROM bank_contacts),
u AS (
  SELECT 'age' AS "column", 0 AS o, CAST(age AS DOUBLE) AS x FROM d UNION ALL
  SELECT 'balance', 1, CAST(balance AS DOUBLE) FROM d UNION ALL
  SELECT 'duration', 2, CAST(duration AS DOUBLE) FROM d UNION ALL
  SELECT 'campaign', 3, CAST(campaign AS DOUBLE) FROM d UNION ALL
  SELECT 'pdays', 4, CAST(pdays AS DOUBLE) FROM d UNION ALL
  SELECT 'previous', 5, CAST(previous AS DOUBLE) FROM d),
m AS (SELECT "column", avg(x) AS mu, count(x) AS n FROM u GROUP BY "column"),
c AS (SELECT u."column", m.n, avg(power(x - mu, 2)) AS m2, avg(power(x - mu, 4)) AS m4
      FROM u JOIN m USING ("column") WHERE x IS NOT NULL GROUP BY u."column", m.n)
SELECT "column", n,
       CASE WHEN n >= 4 AND m2 > 0 THEN
         ((n + 1) * (m4 / (m2 * m2) - 3) + 6) * (n - 1) / ((n - 2.0) * (n - 3.0)) END AS kurtosis
FROM c
"""

FEATURES_TO_SCALE_SQL = """
WITH k AS (""" + COLUMN_KURTOSIS_SQL + """)
SELECT "column",
       CAST(CASE "column" WHEN 'age' THEN 0 WHEN 'balance' THEN 1 WHEN 'duration' THEN 2
            WHEN 'campaign' THEN 3 WHEN 'pdays' THEN 4 ELSE 5 END AS INTEGER) AS position,
       kurtosis, coalesce(kurtosis < -2 OR kurtosis > 2, false) AS scale
FROM k
"""

PROFILE_NUMERIC_COLUMNS_SQL = """
WITH d AS (SELECT DISTINCT * FROM bank_contacts),
u AS (
  SELECT 'age' AS "column", CAST(age AS DOUBLE) AS x FROM d UNION ALL
  SELECT 'balance', CAST(balance AS DOUBLE) FROM d UNION ALL
  SELECT 'day', CAST("day" AS DOUBLE) FROM d UNION ALL
  SELECT 'duration', CAST(duration AS DOUBLE) FROM d UNION ALL
  SELECT 'campaign', CAST(campaign AS DOUBLE) FROM d UNION ALL
  SELECT 'pdays', CAST(pdays AS DOUBLE) FROM d UNION ALL
  SELECT 'previous', CAST(previous AS DOUBLE) FROM d),
m AS (SELECT "column", avg(x) AS mu FROM u GROUP BY "column"),
s AS (SELECT u."column", count(*) AS "rows", count(*) FILTER (WHERE x IS NULL) AS nulls,
             CAST(min(x) AS BIGINT) AS "min", CAST(max(x) AS BIGINT) AS "max", avg(x) AS mean,
             stddev_samp(x) AS stddev, count(x) AS n,
             avg(power(x - mu, 2)) AS m2, avg(power(x - mu, 4)) AS m4
      FROM u JOIN m USING ("column") GROUP BY u."column"),
k AS (SELECT *, CASE WHEN n >= 4 AND m2 > 0 THEN
        ((n + 1) * (m4 / (m2 * m2) - 3) + 6) * (n - 1) / ((n - 2.0) * (n - 3.0)) END AS kurtosis FROM s)
SELECT "column", "rows", nulls, "min", "max", mean, stddev, kurtosis,
       coalesce(kurtosis < -2 OR kurtosis > 2, false) AS scale
FROM k
"""

"""Column profiles per dataset and feature position.

Values of a (dataset, position) are the non-null, non-NaN elements at that
zero-based position of the distinct rows' feature arrays, whatever their
length. The arrays are exploded inside the scan; every statistic is an
aggregation with partial aggregation before the shuffle. Order statistics go
through per-value counts (:mod:`tablelearn.operators.ranks`), so repeated
values cost one row and no group is sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators.ranks import each_number, pick_ranks, value_counts
from tablelearn.operators.sizing import broadcast_if_small
from tablelearn.session import cut_lineage
from tablelearn.sources.tables import dedupe, read_table

KEYS = ["dataset", "position"]


def feature_values(rows: DataFrame, groups: Sequence[str] = ("dataset",)) -> DataFrame:
    """``groups..., position, x`` for every usable element of the feature arrays."""
    return (
        rows.filter(F.col("features").isNotNull())
        .select(*groups, F.posexplode("features").alias("position", "x"))
        .filter(F.col("x").isNotNull() & ~F.isnan("x"))
        .withColumn("position", F.col("position").cast("int"))
    )


def summary(values: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    return values.groupBy(*keys).agg(
        F.count("x").alias("n"), F.min("x").alias("min"), F.max("x").alias("max"),
        (F.max("x") - F.min("x")).alias("range"), F.avg("x").alias("mean"),
        F.var_samp("x").alias("variance"), F.stddev_samp("x").alias("std"),
    )


def moments(values: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Central moments m2..m4 from Spark's numerically stable one-pass moments,
    with bias-corrected skewness and excess kurtosis."""
    agg = values.groupBy(*keys).agg(
        F.count("x").alias("n"), F.var_pop("x").alias("m2"), F.skewness("x").alias("g1"), F.kurtosis("x").alias("g2")
    )
    n = F.col("n").cast("double")
    m2, g1, g2 = F.col("m2"), F.col("g1"), F.col("g2")
    flat = m2 == 0
    return agg.select(
        *keys, "n", "m2",
        F.when(flat, F.lit(0.0)).otherwise(g1 * F.pow(m2, 1.5)).alias("m3"),
        F.when(flat, F.lit(0.0)).otherwise((g2 + F.lit(3.0)) * m2 * m2).alias("m4"),
        F.when((F.col("n") < 3) | flat, F.lit(None).cast("double"))
        .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2)).alias("skewness"),
        F.when((F.col("n") < 4) | flat, F.lit(None).cast("double"))
        .otherwise(((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))).alias("kurtosis"),
    )


def rank_rule_index(q: float) -> Column:
    """Zero-based index ``floor(n * q)``, the last element for ``q = 1``."""
    return F.least(F.floor(F.col("n") * F.lit(q)), F.col("n") - 1)


def rank_quartiles(values: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    ranked = value_counts(values, keys, "x")
    return pick_ranks(ranked, keys, "x", {
        "q1": rank_rule_index(0.25), "median": rank_rule_index(0.5), "q3": rank_rule_index(0.75),
    })


def fences(values: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    q = rank_quartiles(values, keys)
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        *keys, iqr.alias("iqr"),
        ((F.col("q1") + F.lit(2.0) * F.col("median") + F.col("q3")) / F.lit(4.0)).alias("trimean"),
        (F.col("q1") - F.lit(1.5) * iqr).alias("lower_fence"),
        (F.col("q3") + F.lit(1.5) * iqr).alias("upper_fence"),
    )


def histogram(values: DataFrame, width: float = 10.0, keys: Sequence[str] = KEYS) -> DataFrame:
    """Fixed-width bins from ``min - iqr`` past ``max + iqr``; empty bins included,
    the last bin closed on the right so every value is counted once."""
    if width <= 0:
        raise ValueError("bin width must be positive")
    quart = rank_quartiles(values, keys)
    ext = values.groupBy(*keys).agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    w = F.lit(float(width))
    edges = quart.join(ext, list(keys)).select(
        *keys, (F.col("lo") - (F.col("q3") - F.col("q1"))).alias("start"),
        (F.col("hi") + (F.col("q3") - F.col("q1"))).alias("stop"),
    ).withColumn("bins", F.greatest(F.lit(1), F.ceil((F.col("stop") - F.col("start")) / w).cast("int")))
    edges = broadcast_if_small(edges)
    binned = values.join(edges, list(keys)).select(
        *keys, F.least(F.floor((F.col("x") - F.col("start")) / w).cast("int"), F.col("bins") - 1).alias("bin")
    ).groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = each_number(edges.select(*keys, "start", "bins"), F.lit(0), F.col("bins") - 1, "bin").withColumn("bin", F.col("bin").cast("int"))
    return grid.join(binned, [*keys, "bin"], "left").select(
        *keys, "bin", (F.col("start") + F.col("bin") * w).alias("lower"),
        (F.col("start") + (F.col("bin") + 1) * w).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


# Rational approximation of the standard normal quantile function
# (P. J. Acklam), relative error below 1.2e-9.
_A = (-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02, 1.383577518672690e02,
      -3.066479806614716e01, 2.506628277459239e00)
_B = (-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02, 6.680131188771972e01,
      -1.328068155288572e01)
_C = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00, -2.549732539343734e00,
      4.374664141464968e00, 2.938163982698783e00)
_D = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00, 3.754408661907416e00)
_P_LOW = 0.02425


def _poly(coefs: Sequence[float], x: Column) -> Column:
    out = F.lit(coefs[0])
    for c in coefs[1:]:
        out = out * x + F.lit(c)
    return out


def normal_quantile(p: Column) -> Column:
    """Standard normal inverse CDF as a column expression."""
    q_mid = p - F.lit(0.5)
    r_mid = q_mid * q_mid
    mid = _poly(_A, r_mid) * q_mid / (_poly(_B, r_mid) * r_mid + F.lit(1.0))
    q_lo = F.sqrt(F.lit(-2.0) * F.log(p))
    lo = _poly(_C, q_lo) / (_poly(_D, q_lo) * q_lo + F.lit(1.0))
    q_hi = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - p))
    hi = -_poly(_C, q_hi) / (_poly(_D, q_hi) * q_hi + F.lit(1.0))
    return F.when(p < F.lit(_P_LOW), lo).when(p > F.lit(1.0 - _P_LOW), hi).otherwise(mid)


def normal_qq(values: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Ordered values against normal order-statistic medians (Filliben's rule),
    with the least-squares line of ordered on theoretical repeated per row.
    The ranked distinct values are materialized once, since both the line and
    the points read them."""
    ranked = cut_lineage(value_counts(values, keys, "x"))
    n = F.col("n").cast("double")
    i = F.col("rank").cast("double")
    u_last = F.pow(F.lit(0.5), F.lit(1.0) / n)
    u = (F.when(F.col("rank") == F.col("n"), u_last)
         .when(F.col("rank") == 1, F.lit(1.0) - u_last)
         .otherwise((i - F.lit(0.3175)) / (n + F.lit(0.365))))
    points = each_number(ranked, F.col("cnt_below") + 1, F.col("cnt_below") + F.col("cnt"), "rank").select(
        *keys, "n", F.col("x").alias("ordered"), "rank").withColumn("theoretical", normal_quantile(u))
    line = points.groupBy(*keys).agg(
        F.regr_slope("ordered", "theoretical").alias("slope"),
        F.regr_intercept("ordered", "theoretical").alias("intercept"),
    )
    out = points.join(broadcast_if_small(line), list(keys))
    one = F.col("n") == 1
    return out.select(
        *keys, F.col("rank").cast("long").alias("rank"), "theoretical", "ordered",
        F.when(one, F.lit(None).cast("double")).otherwise(F.col("slope")).alias("slope"),
        F.when(one, F.lit(None).cast("double")).otherwise(F.col("intercept")).alias("intercept"),
    )


def box_summary(values: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Interpolated quartiles ``s[h] + frac(h)(s[h+1] - s[h])`` with ``h = (n-1)q``,
    the mean, whisker ends and the count of values beyond them."""
    keys = list(keys)
    ranked = value_counts(values, keys, "x")
    picks = {}
    for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        h = (F.col("n") - 1) * F.lit(q)
        picks[f"{name}_lo"] = F.floor(h)
        picks[f"{name}_hi"] = F.least(F.floor(h) + 1, F.col("n") - 1)
    at = pick_ranks(ranked, keys, "x", picks)
    sizes = ranked.select(*keys, "n").distinct()
    at = at.join(sizes, keys)
    cols = []
    for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        h = (F.col("n") - 1) * F.lit(q)
        frac = h - F.floor(h)
        lo, hi = F.col(f"{name}_lo"), F.col(f"{name}_hi")
        cols.append((lo + frac * (hi - lo)).alias(name))
    quart = at.select(*keys, *cols)
    means = values.groupBy(*keys).agg(F.avg("x").alias("mean"))
    iqr = F.col("q3") - F.col("q1")
    bounds = quart.join(means, keys).withColumn("low_edge", F.col("q1") - F.lit(1.5) * iqr).withColumn(
        "high_edge", F.col("q3") + F.lit(1.5) * iqr
    )
    x = F.col("x")
    ends = ranked.join(broadcast_if_small(bounds.select(*keys, "low_edge", "high_edge")), keys).groupBy(*keys).agg(
        F.min(F.when(x >= F.col("low_edge"), x)).alias("whisker_low"),
        F.max(F.when(x <= F.col("high_edge"), x)).alias("whisker_high"),
        F.sum(F.when((x < F.col("low_edge")) | (x > F.col("high_edge")), F.col("cnt")).otherwise(0)).alias("outliers"),
    )
    return bounds.join(ends, keys).select(
        *keys, "q1", "median", "q3", "mean", "whisker_low", "whisker_high", F.col("outliers").cast("long")
    )


def category_shares(rows: DataFrame) -> DataFrame:
    """Each label's share of the rows of its (dataset, site)."""
    counts = rows.filter(F.col("site").isNotNull() & F.col("label").isNotNull()).groupBy(
        "dataset", "site", "label"
    ).agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("dataset", "site").agg(F.sum("count").alias("total"))
    return counts.join(totals, ["dataset", "site"]).select(
        "dataset", "site", "label", "count", (F.col("count") / F.col("total")).alias("share")
    )


# ---------------------------------------------------------------- jobs

def _values(spark: SparkSession, root: str) -> DataFrame:
    return feature_values(dedupe(read_table(spark, root, "labeled_rows"), "row_id"))


def profile_summary(spark, root):
    """Extremes, range, mean and sample spread per dataset and feature position."""
    return summary(_values(spark, root))


def profile_moments(spark, root):
    """Central moments, skewness and excess kurtosis per dataset and feature position."""
    return moments(_values(spark, root))


def profile_quantiles(spark, root):
    """Rank-rule quartiles per dataset and feature position."""
    return rank_quartiles(_values(spark, root))


def profile_fences(spark, root):
    """Interquartile range, trimean and outlier fences per dataset and feature position."""
    return fences(_values(spark, root))


def histogram_job(spark, root, width=10.0):
    """Fixed-width bin counts per dataset and feature position."""
    return histogram(_values(spark, root), width)


def normal_qq_job(spark, root):
    """Ordered values against normal order-statistic medians per dataset and feature position."""
    return normal_qq(_values(spark, root))


def box_summary_job(spark, root):
    """Box-plot numbers per dataset and feature position."""
    return box_summary(_values(spark, root))


def category_shares_job(spark, root):
    """Each class's share of the examples within each collection site, per dataset."""
    return category_shares(dedupe(read_table(spark, root, "labeled_rows"), "row_id"))


# ---------------------------------------------------------------- SQL statements of the same results (DuckDB)

_VALUES = """
ex AS (
  SELECT dataset, unnest(features) AS x, unnest(range(len(features)))::INTEGER AS position
  FROM (SELECT DISTINCT ON (row_id) * FROM labeled_rows) r WHERE features IS NOT NULL
),
v AS (SELECT dataset, position, x FROM ex
      WHERE x IS NOT NULL AND (isfinite(x) OR x = 'inf'::DOUBLE OR x = '-inf'::DOUBLE))"""

_SORTED = _VALUES + """,
s AS (SELECT dataset, position, x, row_number() OVER (PARTITION BY dataset, position ORDER BY x) - 1 AS idx,
             count(*) OVER (PARTITION BY dataset, position) AS n FROM v)"""

PROFILE_SUMMARY_SQL = "WITH " + _VALUES + """
SELECT dataset, position, count(*) AS n, min(x) AS min, max(x) AS max, max(x) - min(x) AS range, avg(x) AS mean,
       var_samp(x) AS variance, stddev_samp(x) AS std
FROM v GROUP BY dataset, position
"""

PROFILE_MOMENTS_SQL = "WITH " + _VALUES + """,
m AS (SELECT dataset, position, avg(x) AS mu FROM v GROUP BY ALL),
c AS (SELECT v.dataset, v.position, count(*) AS n, avg(pow(x - mu, 2)) AS m2, avg(pow(x - mu, 3)) AS m3,
             avg(pow(x - mu, 4)) AS m4
      FROM v JOIN m USING (dataset, position) GROUP BY ALL)
SELECT dataset, position, n, m2, m3, m4,
       CASE WHEN n < 3 OR m2 = 0 THEN NULL ELSE m3 / pow(m2, 1.5) * sqrt(n * (n - 1)) / (n - 2) END AS skewness,
       CASE WHEN n < 4 OR m2 = 0 THEN NULL
            ELSE ((n + 1) * (m4 / pow(m2, 2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)) END AS kurtosis
FROM c
"""

PROFILE_QUANTILES_SQL = "WITH " + _SORTED + """
SELECT dataset, position,
       max(x) FILTER (WHERE idx = floor(n * 0.25)) AS q1,
       max(x) FILTER (WHERE idx = floor(n * 0.5)) AS median,
       max(x) FILTER (WHERE idx = floor(n * 0.75)) AS q3
FROM s GROUP BY dataset, position
"""

PROFILE_FENCES_SQL = "WITH q AS (" + PROFILE_QUANTILES_SQL + """)
SELECT dataset, position, q3 - q1 AS iqr, (q1 + 2 * median + q3) / 4 AS trimean,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM q
"""

HISTOGRAM_SQL = "WITH " + _SORTED + """,
q AS (SELECT dataset, position, min(x) AS lo, max(x) AS hi,
             max(x) FILTER (WHERE idx = floor(n * 0.75)) - max(x) FILTER (WHERE idx = floor(n * 0.25)) AS iqr
      FROM s GROUP BY ALL),
e AS (SELECT dataset, position, lo - iqr AS start,
             greatest(1, ceil(((hi + iqr) - (lo - iqr)) / 10.0))::INTEGER AS bins FROM q),
b AS (SELECT v.dataset, v.position, least(floor((x - start) / 10.0)::INTEGER, bins - 1) AS bin, count(*) AS cnt
      FROM v JOIN e USING (dataset, position) GROUP BY ALL),
g AS (SELECT dataset, position, start, unnest(range(0, bins)) AS bin FROM e)
SELECT g.dataset, g.position, g.bin::INTEGER AS bin, start + g.bin * 10.0 AS lower, start + (g.bin + 1) * 10.0 AS upper,
       coalesce(b.cnt, 0)::BIGINT AS count
FROM g LEFT JOIN b USING (dataset, position, bin)
"""

BOX_SUMMARY_SQL = "WITH " + _SORTED + """,
q AS (SELECT dataset, position, avg(x) AS mean, any_value(n) AS n,
             max(x) FILTER (WHERE idx = floor((n - 1) * 0.25)) AS a1,
             max(x) FILTER (WHERE idx = least(floor((n - 1) * 0.25) + 1, n - 1)) AS b1,
             max(x) FILTER (WHERE idx = floor((n - 1) * 0.5)) AS a2,
             max(x) FILTER (WHERE idx = least(floor((n - 1) * 0.5) + 1, n - 1)) AS b2,
             max(x) FILTER (WHERE idx = floor((n - 1) * 0.75)) AS a3,
             max(x) FILTER (WHERE idx = least(floor((n - 1) * 0.75) + 1, n - 1)) AS b3
      FROM s GROUP BY ALL),
k AS (SELECT dataset, position, mean,
             a1 + ((n - 1) * 0.25 - floor((n - 1) * 0.25)) * (b1 - a1) AS q1,
             a2 + ((n - 1) * 0.5 - floor((n - 1) * 0.5)) * (b2 - a2) AS median,
             a3 + ((n - 1) * 0.75 - floor((n - 1) * 0.75)) * (b3 - a3) AS q3 FROM q)
SELECT k.dataset, k.position, q1, median, q3, mean,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count_if(x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM k JOIN v USING (dataset, position) GROUP BY k.dataset, k.position, q1, median, q3, mean
"""

CATEGORY_SHARES_SQL = """
WITH r AS (SELECT DISTINCT ON (row_id) * FROM labeled_rows),
c AS (SELECT dataset, site, label, count(*) AS count FROM r WHERE site IS NOT NULL AND label IS NOT NULL GROUP BY ALL)
SELECT dataset, site, label, count, count::DOUBLE / sum(count) OVER (PARTITION BY dataset, site) AS share FROM c
"""

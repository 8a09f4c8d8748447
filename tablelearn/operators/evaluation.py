"""Metrics of stored predictions, per method and repeat.

Every metric first drops rows whose prediction is NaN. The additive metrics
are one grouped aggregation with partial aggregation before the shuffle; AUC
and ROC points need value order and go through :mod:`tablelearn.operators.ranks`.

Signs say which direction is better: +1 for ``acc``, ``auc``, ``f1_score``,
``r2_score`` and ``correlation``, the registered sign for a user's metric, and
-1 for every other one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.arrays import argmax_first
from tablelearn.operators.ranks import sums_below
from tablelearn.sources.tables import CLASSIFICATION_DATASETS, REGRESSION_DATASETS, read_table

NAN = float("nan")
GROUP = ("method", "repeat")
POSITIVE_METRICS = ("acc", "auc", "f1_score", "r2_score", "correlation")


def metric_sign(metric: Column | str) -> Column:
    """The direction in which a metric is better; a registered metric's own sign counts first."""
    m = F.col(metric) if isinstance(metric, str) else metric
    sign = F.when(m.isin(*POSITIVE_METRICS), F.lit(1.0)).otherwise(F.lit(-1.0))
    for spec in _REGISTRY.values():
        sign = F.when(m == spec.name, F.lit(spec.sign)).otherwise(sign)
    return sign


def nan_if(cond: Column, value: Column) -> Column:
    return F.when(cond, F.lit(NAN)).otherwise(value)


def valid_prediction() -> Column:
    return ~F.isnan("prediction")


# ---------------------------------------------------------------- aggregates

def accuracy_agg() -> Column:
    n = F.count(F.lit(1))
    return nan_if(n == 0, F.sum((F.col("prediction") == F.col("label")).cast("double")) / n)


def mae_agg() -> Column:
    return nan_if(F.count(F.lit(1)) == 0, F.avg(F.abs(F.col("label") - F.col("prediction"))))


def mse_agg() -> Column:
    e = F.col("label") - F.col("prediction")
    return nan_if(F.count(F.lit(1)) == 0, F.avg(e * e))


def r2_agg() -> Column:
    e = F.col("label") - F.col("prediction")
    n = F.count(F.lit(1))
    sst = F.var_pop("label") * n
    return nan_if((n == 0) | (sst == 0) | sst.isNull(), F.lit(1.0) - F.sum(e * e) / sst)


def f1_agg() -> Column:
    y, p = F.col("label"), F.col("prediction")
    tp = F.sum(((y == 1) & (p == 1)).cast("double"))
    fp = F.sum(((y == 0) & (p == 1)).cast("double"))
    fn = F.sum(((y == 1) & (p == 0)).cast("double"))
    den = F.lit(2.0) * tp + fp + fn
    return F.when(den == 0, F.lit(0.0)).otherwise(F.lit(2.0) * tp / den)


def correlation_agg() -> Column:
    n = F.count(F.lit(1))
    sx, sy = F.stddev_pop("label"), F.stddev_pop("prediction")
    return F.when((n >= 2) & (sx > 0) & (sy > 0), F.covar_pop("label", "prediction") / (sx * sy)).otherwise(F.lit(NAN))


def quantile_agg(q: float | Sequence[float]) -> Column:
    levels = [q] if isinstance(q, (int, float)) else list(q)
    e = F.col("label") - F.col("prediction")
    total = None
    for level in levels:
        term = F.avg(F.greatest(F.lit(float(level)) * e, F.lit(float(level) - 1.0) * e))
        total = term if total is None else total + term
    return total


def cdf_loss_agg(anchor: float, eps: float = 1e-6) -> Column:
    p = F.least(F.greatest(F.col("probability")[1], F.lit(eps)), F.lit(1.0 - eps))
    below = (F.col("label") <= F.lit(float(anchor))).cast("double")
    return -F.avg(below * p / (F.lit(1.0) - p) - F.log(F.lit(1.0) - p))


# ---------------------------------------------------------------- inputs

def classification_scores(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col("dataset").isin(*CLASSIFICATION_DATASETS))


def regression_scores(scored: DataFrame) -> DataFrame:
    return scored.filter(F.col("dataset").isin(*REGRESSION_DATASETS))


def _per_group(df: DataFrame, value: Column, groups: Sequence[str] = GROUP) -> DataFrame:
    """Aggregate the valid rows per group; groups whose rows are all invalid give NaN."""
    present = df.select(*groups).distinct()
    got = df.filter(valid_prediction()).groupBy(*groups).agg(value.alias("value"))
    return present.join(got, list(groups), "left").select(*groups, F.coalesce("value", F.lit(NAN)).alias("value"))


def accuracy(scored: DataFrame, groups: Sequence[str] = GROUP) -> DataFrame:
    return _per_group(classification_scores(scored), accuracy_agg(), groups)


def mae(scored: DataFrame, groups: Sequence[str] = GROUP) -> DataFrame:
    return _per_group(regression_scores(scored), mae_agg(), groups)


def mse(scored: DataFrame, groups: Sequence[str] = GROUP) -> DataFrame:
    return _per_group(regression_scores(scored), mse_agg(), groups)


def r2(scored: DataFrame, groups: Sequence[str] = GROUP) -> DataFrame:
    return _per_group(regression_scores(scored), r2_agg(), groups)


def correlation(scored: DataFrame, groups: Sequence[str] = GROUP) -> DataFrame:
    return _per_group(regression_scores(scored), correlation_agg(), groups)


def f1(scored: DataFrame, groups: Sequence[str] = GROUP) -> DataFrame:
    return _per_group(scored.filter(F.col("dataset") == "screening"), f1_agg(), groups)


def quantile_loss(scored: DataFrame, q: float | Sequence[float], groups: Sequence[str] = GROUP) -> DataFrame:
    return regression_scores(scored).filter(valid_prediction()).groupBy(*groups).agg(quantile_agg(q).alias("value"))


def cdf_loss_levels(scored: DataFrame, groups: Sequence[str] = GROUP) -> DataFrame:
    """Pinball loss with every predicted probability as a level for every error,
    summed over the levels: ``mean(e) * sum(p) + rows * mean(max(-e, 0))``."""
    rows = scored.filter((F.col("dataset") == "screening") & valid_prediction() & F.col("probability")[1].isNotNull())
    error = F.col("label") - F.col("prediction")
    value = F.avg(error) * F.sum(F.col("probability")[1]) + F.sum(F.greatest(-error, F.lit(0.0)))
    return rows.groupBy(*groups).agg(value.alias("value"))


def cdf_loss(scored: DataFrame, anchor: float, eps: float = 1e-6, groups: Sequence[str] = GROUP) -> DataFrame:
    rows = scored.filter((F.col("dataset") == "screening") & F.col("probability").isNotNull() & valid_prediction())
    return rows.groupBy(*groups).agg(cdf_loss_agg(anchor, eps).alias("value"))


def balanced_error(scored: DataFrame, groups: Sequence[str] = GROUP) -> DataFrame:
    """Half the class mean of miss rate plus false-alarm rate, one class against the rest."""
    g = list(groups)
    rows = classification_scores(scored).filter(valid_prediction())
    confusion = rows.groupBy(*g, "label", "prediction").agg(F.count(F.lit(1)).alias("cnt"))
    per_label = confusion.groupBy(*g, F.col("label").alias("cls")).agg(
        F.sum("cnt").alias("pos"), F.sum(F.when(F.col("prediction") == F.col("label"), F.col("cnt")).otherwise(0)).alias("tp")
    )
    per_pred = confusion.groupBy(*g, F.col("prediction").alias("cls")).agg(F.sum("cnt").alias("called"))
    total = confusion.groupBy(*g).agg(F.sum("cnt").alias("n"))
    classes = per_label.join(per_pred, [*g, "cls"], "left").join(total, g)
    neg = F.col("n") - F.col("pos")
    fp = F.coalesce(F.col("called"), F.lit(0)) - F.col("tp")
    term = (F.col("pos") - F.col("tp")) / F.col("pos") + F.when(neg == 0, F.lit(NAN)).otherwise(fp / neg)
    return classes.groupBy(*g).agg((F.lit(0.5) * F.avg(term)).alias("value"))


def binary_scores(scored: DataFrame) -> DataFrame:
    """Screening rows with a usable score: the second probability element."""
    return scored.filter(
        (F.col("dataset") == "screening") & valid_prediction() & F.col("probability").isNotNull()
    ).withColumn("score", F.col("probability")[1]).filter(F.col("score").isNotNull())


def score_counts(rows: DataFrame, groups: Sequence[str], positive: Column) -> DataFrame:
    """One row per (groups, score) with positive and negative counts and the counts below."""
    counts = rows.groupBy(*groups, "score").agg(
        F.sum(positive.cast("long")).alias("pos"), F.sum((~positive).cast("long")).alias("neg")
    )
    return sums_below(counts, groups, "score", ["pos", "neg"])


def roc_curve(scored: DataFrame, groups: Sequence[str] = GROUP) -> DataFrame:
    """False and true positive rates at each distinct score cut (scores at or above the cut)."""
    g = list(groups)
    pts = score_counts(binary_scores(scored), g, F.col("label") == 1)
    P, N = F.col("pos_total"), F.col("neg_total")
    return pts.select(
        *g, F.col("score").alias("threshold"),
        nan_if(N == 0, (N - F.col("neg_below")) / N).alias("fpr"),
        nan_if(P == 0, (P - F.col("pos_below")) / P).alias("tpr"),
    )


def best_threshold(scored: DataFrame, metric: str = "acc", groups: Sequence[str] = GROUP) -> DataFrame:
    """The cut maximizing accuracy (``acc``) or minimizing balanced error (``ber``);
    candidates are every distinct score and +infinity; ties go to the highest cut."""
    return best_cut(binary_scores(scored), metric, groups)


def best_cut(rows: DataFrame, metric: str = "acc", groups: Sequence[str] = ()) -> DataFrame:
    """``best_threshold`` over rows that hold a ``score`` and a 0/1 ``label``.

    One pass over the ranked distinct scores: every score is a candidate cut,
    and the cut above all scores (+infinity, no positives predicted) is
    compared within the same aggregation. Objectives are compared as whole
    numbers, so cuts tie exactly when they are equally good. A group with one
    class has no cut: threshold and objective are NaN."""
    if metric not in ("acc", "ber"):
        raise ValueError(f"unknown threshold metric {metric!r}")
    g = list(groups)
    pts = score_counts(rows, g, F.col("label") == 1)
    P, N = F.col("pos_total"), F.col("neg_total")
    hits, alarms = P - F.col("pos_below"), N - F.col("neg_below")
    if metric == "acc":  # rows that the cut gets right
        gain, above, value = hits + F.col("neg_below"), N, F.col("gain") / (P + N)
    else:  # balanced error is (1 - gain / (P N)) / 2
        wide = [c.cast("decimal(19,0)") for c in (hits, N, alarms, P)]
        gain, above, value = wide[0] * wide[1] - wide[2] * wide[3], F.lit(0), (1 - F.col("gain").cast("double") / P / N) / 2
    best = pts.groupBy(*g).agg(F.max(F.struct(gain.alias("gain"), F.col("score").alias("threshold"))).alias("best"),
                               F.first(P).alias("pos_total"), F.first(N).alias("neg_total"))
    none_wins = above >= F.col("best.gain")
    best = best.select(*g, "pos_total", "neg_total", F.when(none_wins, above).otherwise(F.col("best.gain")).alias("gain"),
                       F.when(none_wins, float("inf")).otherwise(F.col("best.threshold")).alias("threshold"))
    one_class = (P == 0) | (N == 0)
    return best.select(*g, nan_if(one_class, F.col("threshold")).alias("threshold"), nan_if(one_class, value).alias("objective"))


def auc(scored: DataFrame, groups: Sequence[str] = GROUP) -> DataFrame:
    """Exact ROC area with ties counted half: class one for two classes, else the
    unweighted one-versus-rest mean over the probability positions."""
    g = list(groups)
    rows = classification_scores(scored).filter(F.col("probability").isNotNull() & valid_prediction())
    k = F.size("probability")
    per_class = rows.select(*g, "label", F.posexplode("probability").alias("cls", "score"), k.alias("k")).filter(
        (F.col("k") > 2) | (F.col("cls") == 1)
    )
    keys = [*g, "cls"]
    ranked = score_counts(per_class, keys, F.col("label") == F.col("cls"))
    area = ranked.groupBy(*keys).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.lit(0.5) * F.col("neg"))).alias("wins"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
    )
    value = nan_if((F.col("P") == 0) | (F.col("N") == 0), F.col("wins") / (F.col("P") * F.col("N")))
    return area.groupBy(*g).agg(F.avg(value).alias("value"))


def valid_predictions(scored: DataFrame, groups: Sequence[str] = GROUP) -> DataFrame:
    ok = valid_prediction() & (
        F.col("probability").isNull() | ~F.exists("probability", lambda x: x.isNull() | F.isnan(x))
    )
    return scored.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(ok, 1)).alias("valid_rows")
    ).withColumn("valid_share", F.col("valid_rows") / F.col("rows"))


def predict_label(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Class labels from probability vectors: a cut for two classes, else the first
    position of the largest element."""
    p = F.col("probability")
    label = F.when(F.size(p) == 2, (p[1] >= F.lit(threshold)).cast("int")).otherwise(argmax_first(p))
    return scored.filter(p.isNotNull()).select("score_id", "method", label.alias("label"))


# ---------------------------------------------------------------- registry of user metrics

@dataclass
class MetricSpec:
    """A metric: its sign, whether it reads probabilities, and a builder that turns
    a config into ``(name, aggregate)`` pairs evaluated on the valid rows."""

    name: str
    sign: float
    requires_prob: bool
    build: Callable[[dict], list[tuple[object, Column]]]
    config: dict = field(default_factory=dict)


_REGISTRY: dict[str, MetricSpec] = {}


def register_metric(name: str, sign: float, requires_prob: bool = False, **config):
    """Decorator registering ``build(config) -> [(part, aggregate Column), ...]``.
    A registered metric takes precedence over a built-in of the same name."""

    def wrap(build):
        _REGISTRY[name] = MetricSpec(name, float(sign), requires_prob, build, dict(config))
        return build

    return wrap


def unregister_metric(name: str) -> None:
    _REGISTRY.pop(name, None)


def registered_metric(name: str) -> MetricSpec | None:
    return _REGISTRY.get(name)


def evaluate_registered(rows: DataFrame, name: str, groups: Sequence[str] = GROUP, **config) -> DataFrame:
    """Evaluate a registered metric per group: one row per (groups, part) with ``value``."""
    spec = _REGISTRY[name]
    cfg = {**spec.config, **config}
    parts = spec.build(cfg)
    rows = rows.filter(valid_prediction())
    if spec.requires_prob:
        rows = rows.filter(F.col("probability").isNotNull())
    wide = rows.groupBy(*groups).agg(*[agg.alias(f"__part{i}") for i, (_, agg) in enumerate(parts)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(part).alias("part"), F.col(f"__part{i}").alias("value")) for i, (part, _) in enumerate(parts)
    ]))
    return wide.select(*groups, stacked.alias("s")).select(*groups, "s.part", "s.value")


@register_metric("score_share_at_or_above", sign=1.0, requires_prob=True, cuts=(0.5, 0.7, 0.9))
def _score_share(cfg: dict) -> list[tuple[object, Column]]:
    score = F.col("probability")[1]
    return [(float(c), F.avg((score >= F.lit(float(c))).cast("double"))) for c in cfg["cuts"]]


def score_share_metric(scored: DataFrame, cuts: Sequence[float] = (0.5, 0.7, 0.9)) -> DataFrame:
    rows = scored.filter(F.col("dataset") == "screening")
    out = evaluate_registered(rows, "score_share_at_or_above", cuts=tuple(cuts))
    return out.select("method", "repeat", F.col("part").cast("double").alias("cut"), "value")


# ---------------------------------------------------------------- all metrics in one table

METRIC_NAMES = ("acc", "auc", "ber", "f1_score", "mae", "mse", "r2_score", "correlation")


def metrics_by_method(scored: DataFrame) -> DataFrame:
    """Every method and repeat on all metrics of its task, one row per metric. A
    registered metric with the name of a built-in one takes its place."""
    clf = classification_scores(scored).filter(valid_prediction())
    reg = regression_scores(scored).filter(valid_prediction())
    clf_wide = clf.groupBy(*GROUP).agg(accuracy_agg().alias("acc"))
    f1_wide = clf.filter(F.col("dataset") == "screening").groupBy(*GROUP).agg(f1_agg().alias("value"))
    reg_wide = reg.groupBy(*GROUP).agg(
        mae_agg().alias("mae"), mse_agg().alias("mse"), r2_agg().alias("r2_score"), correlation_agg().alias("correlation")
    )

    def long(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
        st = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]))
        return df.select(*GROUP, st.alias("s")).select(*GROUP, "s.metric", "s.value")

    parts = [
        long(clf_wide, ["acc"]),
        auc(scored).select(*GROUP, F.lit("auc").alias("metric"), "value"),
        balanced_error(scored).select(*GROUP, F.lit("ber").alias("metric"), "value"),
        f1_wide.select(*GROUP, F.lit("f1_score").alias("metric"), "value"),
        long(reg_wide, ["mae", "mse", "r2_score", "correlation"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    own = [name for name in METRIC_NAMES if registered_metric(name)]
    for name in own:
        rows = classification_scores(scored) if name in ("acc", "auc", "ber", "f1_score") else regression_scores(scored)
        own_values = evaluate_registered(rows, name).select(*GROUP, F.lit(name).alias("metric"), F.col("value").cast("double").alias("value"))
        out = out.filter(F.col("metric") != name).unionByName(own_values)
    return out


# ---------------------------------------------------------------- jobs over the stored predictions

def _scored(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scored_rows")


def metric_accuracy(spark, root):
    """Accuracy of the stored classification predictions per method and repeat."""
    return accuracy(_scored(spark, root))


def metric_mae(spark, root):
    """Mean absolute error of the stored regression predictions per method and repeat."""
    return mae(_scored(spark, root))


def metric_mse(spark, root):
    """Mean squared error of the stored regression predictions per method and repeat."""
    return mse(_scored(spark, root))


def metric_r2(spark, root):
    """Coefficient of determination of the stored regression predictions per method and repeat."""
    return r2(_scored(spark, root))


def metric_f1(spark, root):
    """Binary F1 score for class one per method and repeat."""
    return f1(_scored(spark, root))


def metric_correlation(spark, root):
    """Pearson correlation of the stored regression predictions per method and repeat."""
    return correlation(_scored(spark, root))


def metric_ber(spark, root):
    """Balanced error rate of the stored classification predictions per method and repeat."""
    return balanced_error(_scored(spark, root))


def metric_auc(spark, root):
    """Exact ROC area of the stored probabilities per method and repeat."""
    return auc(_scored(spark, root))


def metric_quantile(spark, root, q=(0.1, 0.5, 0.9)):
    """Pinball loss summed over the quantile levels per method and repeat."""
    return quantile_loss(_scored(spark, root), q)


def metric_cdf_loss_levels(spark, root):
    """Pinball loss of the stored predictions with their probabilities as quantile levels."""
    return cdf_loss_levels(_scored(spark, root))


def metric_cdf_loss(spark, root, anchor=0.5):
    """Odds-based loss of the stored probabilities that the label is at most the anchor."""
    return cdf_loss(_scored(spark, root), anchor)


def roc_curve_job(spark, root):
    """False and true positive rates at every distinct score cut per method and repeat."""
    return roc_curve(_scored(spark, root))


def best_threshold_job(spark, root, metric="acc"):
    """The accuracy-maximizing score cut per method and repeat of the stored binary predictions."""
    return best_threshold(_scored(spark, root), metric)


def valid_predictions_job(spark, root):
    """Rows and usable rows per method and repeat."""
    return valid_predictions(_scored(spark, root))


def predict_label_job(spark, root, threshold=0.5):
    """Class labels from the stored probability vectors."""
    return predict_label(_scored(spark, root), threshold)


def custom_metric_job(spark, root, cuts=(0.5, 0.7, 0.9)):
    """A registered user metric: the share of scores at or above each cut."""
    return score_share_metric(_scored(spark, root), cuts)


def metrics_by_method_job(spark, root):
    """Every stored method and repeat on all metrics of its task, one row per metric."""
    return metrics_by_method(_scored(spark, root))


# ---------------------------------------------------------------- SQL statements of the same results (DuckDB)
# NaN is tested with isfinite because DuckDB folds isnan() away from Parquet statistics.

_CLF = "dataset IN ('screening', 'glyphs', 'petals')"
_REG = "dataset IN ('housing', 'curve', 'cubic')"

ACCURACY_SQL = f"""
SELECT method, repeat,
       CASE WHEN count_if(NOT (NOT isfinite(prediction) AND prediction <> 'inf'::DOUBLE AND prediction <> '-inf'::DOUBLE)) = 0 THEN 'nan'::DOUBLE
            ELSE count_if(NOT (NOT isfinite(prediction) AND prediction <> 'inf'::DOUBLE AND prediction <> '-inf'::DOUBLE) AND prediction = label)::DOUBLE / count_if(NOT (NOT isfinite(prediction) AND prediction <> 'inf'::DOUBLE AND prediction <> '-inf'::DOUBLE)) END AS value
FROM scored_rows WHERE {_CLF} GROUP BY method, repeat
"""

MAE_SQL = f"""
SELECT method, repeat,
       coalesce(avg(abs(label - prediction)) FILTER (WHERE NOT (NOT isfinite(prediction) AND prediction <> 'inf'::DOUBLE AND prediction <> '-inf'::DOUBLE)), 'nan'::DOUBLE) AS value
FROM scored_rows WHERE {_REG} GROUP BY method, repeat
"""

MSE_SQL = f"""
SELECT method, repeat,
       coalesce(avg(pow(label - prediction, 2)) FILTER (WHERE NOT (NOT isfinite(prediction) AND prediction <> 'inf'::DOUBLE AND prediction <> '-inf'::DOUBLE)), 'nan'::DOUBLE) AS value
FROM scored_rows WHERE {_REG} GROUP BY method, repeat
"""

R2_SQL = f"""
WITH v AS (SELECT method, repeat, label, prediction FROM scored_rows WHERE {_REG}),
g AS (SELECT DISTINCT method, repeat FROM v),
s AS (SELECT method, repeat, sum(pow(label - prediction, 2)) AS sse, var_pop(label) * count(*) AS sst
      FROM v WHERE NOT (NOT isfinite(prediction) AND prediction <> 'inf'::DOUBLE AND prediction <> '-inf'::DOUBLE) GROUP BY method, repeat)
SELECT g.method, g.repeat,
       CASE WHEN s.sst IS NULL OR s.sst = 0 THEN 'nan'::DOUBLE ELSE 1 - s.sse / s.sst END AS value
FROM g LEFT JOIN s USING (method, repeat)
"""

F1_SQL = """
SELECT method, repeat,
       CASE WHEN 2 * count_if(label = 1 AND prediction = 1) + count_if(label = 0 AND prediction = 1)
                 + count_if(label = 1 AND prediction = 0) = 0 THEN 0.0
            ELSE 2.0 * count_if(label = 1 AND prediction = 1)
                 / (2 * count_if(label = 1 AND prediction = 1) + count_if(label = 0 AND prediction = 1)
                    + count_if(label = 1 AND prediction = 0)) END AS value
FROM scored_rows WHERE dataset = 'screening' AND NOT (NOT isfinite(prediction) AND prediction <> 'inf'::DOUBLE AND prediction <> '-inf'::DOUBLE) GROUP BY method, repeat
"""

CORRELATION_SQL = f"""
WITH v AS (SELECT method, repeat, label, prediction FROM scored_rows WHERE {_REG}),
g AS (SELECT DISTINCT method, repeat FROM v),
s AS (SELECT method, repeat, count(*) AS n, stddev_pop(label) AS sx, stddev_pop(prediction) AS sy,
             covar_pop(label, prediction) AS c
      FROM v WHERE NOT (NOT isfinite(prediction) AND prediction <> 'inf'::DOUBLE AND prediction <> '-inf'::DOUBLE) GROUP BY method, repeat)
SELECT g.method, g.repeat,
       CASE WHEN s.n >= 2 AND s.sx > 0 AND s.sy > 0 THEN s.c / (s.sx * s.sy) ELSE 'nan'::DOUBLE END AS value
FROM g LEFT JOIN s USING (method, repeat)
"""

QUANTILE_SQL = f"""
SELECT method, repeat,
       avg(greatest(0.1 * (label - prediction), (0.1 - 1) * (label - prediction)))
       + avg(greatest(0.5 * (label - prediction), (0.5 - 1) * (label - prediction)))
       + avg(greatest(0.9 * (label - prediction), (0.9 - 1) * (label - prediction))) AS value
FROM scored_rows WHERE {_REG} AND NOT (NOT isfinite(prediction) AND prediction <> 'inf'::DOUBLE AND prediction <> '-inf'::DOUBLE) GROUP BY method, repeat
"""

CDF_LOSS_LEVELS_SQL = """
WITH r AS (SELECT method, repeat, label - prediction AS e, probability[2] AS p FROM scored_rows
           WHERE dataset = 'screening' AND probability[2] IS NOT NULL AND (isfinite(prediction) OR abs(prediction) = 'inf'::DOUBLE)),
levels AS (SELECT method, repeat, p, count(*) AS n FROM r GROUP BY ALL),
errors AS (SELECT method, repeat, e, count(*) AS m FROM r GROUP BY ALL),
totals AS (SELECT method, repeat, count(*) AS total FROM r GROUP BY ALL)
SELECT method, repeat, sum(n * m * greatest(p * e, (p - 1) * e) / total) AS value
FROM levels JOIN errors USING (method, repeat) JOIN totals USING (method, repeat) GROUP BY method, repeat
"""

CDF_LOSS_SQL = """
WITH v AS (SELECT method, repeat, label, least(greatest(probability[2], 1e-6), 1 - 1e-6) AS p
           FROM scored_rows WHERE dataset = 'screening' AND probability IS NOT NULL AND NOT (NOT isfinite(prediction) AND prediction <> 'inf'::DOUBLE AND prediction <> '-inf'::DOUBLE))
SELECT method, repeat, -avg(CASE WHEN label <= 0.5 THEN 1.0 ELSE 0.0 END * p / (1 - p) - ln(1 - p)) AS value
FROM v GROUP BY method, repeat
"""

BER_SQL = f"""
WITH v AS (SELECT method, repeat, label, prediction FROM scored_rows WHERE {_CLF} AND NOT (NOT isfinite(prediction) AND prediction <> 'inf'::DOUBLE AND prediction <> '-inf'::DOUBLE)),
n AS (SELECT method, repeat, count(*) AS n FROM v GROUP BY method, repeat),
c AS (SELECT DISTINCT method, repeat, label AS cls FROM v),
t AS (SELECT c.method, c.repeat, c.cls,
             count_if(v.label = c.cls) AS pos,
             count_if(v.label = c.cls AND v.prediction <> c.cls) AS fn,
             count_if(v.label <> c.cls AND v.prediction = c.cls) AS fp
      FROM c JOIN v ON c.method = v.method AND c.repeat = v.repeat GROUP BY c.method, c.repeat, c.cls)
SELECT t.method, t.repeat,
       0.5 * avg(t.fn::DOUBLE / t.pos + CASE WHEN n.n - t.pos = 0 THEN 'nan'::DOUBLE ELSE t.fp::DOUBLE / (n.n - t.pos) END) AS value
FROM t JOIN n USING (method, repeat) GROUP BY t.method, t.repeat
"""

AUC_SQL = f"""
WITH v AS (SELECT method, repeat, label, probability, len(probability) AS k FROM scored_rows
           WHERE {_CLF} AND probability IS NOT NULL AND NOT (NOT isfinite(prediction) AND prediction <> 'inf'::DOUBLE AND prediction <> '-inf'::DOUBLE)),
e AS (SELECT method, repeat, label, k, u.cls - 1 AS cls, probability[u.cls] AS score
      FROM v, (SELECT unnest(range(1, 11)) AS cls) u WHERE u.cls <= k),
e2 AS (SELECT * FROM e WHERE k > 2 OR cls = 1),
c AS (SELECT method, repeat, cls, score, count_if(label = cls) AS pos, count_if(label <> cls) AS neg
      FROM e2 GROUP BY method, repeat, cls, score),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY method, repeat, cls ORDER BY score
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM c),
a AS (SELECT method, repeat, cls, sum(pos * (neg_below + 0.5 * neg)) AS wins, sum(pos) AS p, sum(neg) AS n
      FROM r GROUP BY method, repeat, cls)
SELECT method, repeat, avg(CASE WHEN p = 0 OR n = 0 THEN 'nan'::DOUBLE ELSE wins / (p * n) END) AS value
FROM a GROUP BY method, repeat
"""

_BINARY = """
v AS (SELECT method, repeat, label, probability[2] AS score FROM scored_rows
      WHERE dataset = 'screening' AND NOT (NOT isfinite(prediction) AND prediction <> 'inf'::DOUBLE AND prediction <> '-inf'::DOUBLE) AND probability IS NOT NULL AND probability[2] IS NOT NULL),
c AS (SELECT method, repeat, score, count_if(label = 1) AS pos, count_if(label <> 1) AS neg FROM v GROUP BY ALL),
r AS (SELECT *, sum(pos) OVER (PARTITION BY method, repeat ORDER BY score DESC) AS pos_ge,
               sum(neg) OVER (PARTITION BY method, repeat ORDER BY score DESC) AS neg_ge,
               sum(pos) OVER (PARTITION BY method, repeat) AS P, sum(neg) OVER (PARTITION BY method, repeat) AS N
      FROM c)
"""

ROC_SQL = "WITH " + _BINARY + """
SELECT method, repeat, score AS threshold,
       CASE WHEN N = 0 THEN 'nan'::DOUBLE ELSE neg_ge::DOUBLE / N END AS fpr,
       CASE WHEN P = 0 THEN 'nan'::DOUBLE ELSE pos_ge::DOUBLE / P END AS tpr
FROM r
"""

BEST_THRESHOLD_SQL = "WITH " + _BINARY + """,
cand AS (SELECT method, repeat, score AS threshold, pos_ge + N - neg_ge AS correct, P, N FROM r
         UNION ALL
         SELECT DISTINCT method, repeat, 'inf'::DOUBLE, N, P, N FROM r)
SELECT method, repeat, CASE WHEN P = 0 OR N = 0 THEN 'nan'::DOUBLE ELSE threshold END AS threshold,
       CASE WHEN P = 0 OR N = 0 THEN 'nan'::DOUBLE ELSE correct::DOUBLE / (P + N) END AS objective
FROM (SELECT *, row_number() OVER (PARTITION BY method, repeat ORDER BY correct DESC, threshold DESC) AS rn FROM cand)
WHERE rn = 1
"""

VALID_PREDICTIONS_SQL = """
SELECT method, repeat, count(*) AS rows,
       count_if(NOT (NOT isfinite(prediction) AND prediction <> 'inf'::DOUBLE AND prediction <> '-inf'::DOUBLE) AND (probability IS NULL
                OR NOT list_bool_or(list_transform(probability, lambda x: x IS NULL OR (NOT isfinite(x) AND x <> 'inf'::DOUBLE AND x <> '-inf'::DOUBLE))))) AS valid_rows,
       valid_rows::DOUBLE / rows AS valid_share
FROM scored_rows GROUP BY method, repeat
"""

PREDICT_LABEL_SQL = """
SELECT score_id, method,
       CASE WHEN len(probability) = 2 THEN (probability[2] >= 0.5)::INTEGER
            ELSE (list_position(probability, list_max(probability)) - 1)::INTEGER END AS label
FROM scored_rows WHERE probability IS NOT NULL
"""

SCORE_SHARE_SQL = """
WITH v AS (SELECT method, repeat, probability[2] AS score FROM scored_rows
           WHERE dataset = 'screening' AND NOT (NOT isfinite(prediction) AND prediction <> 'inf'::DOUBLE AND prediction <> '-inf'::DOUBLE) AND probability IS NOT NULL),
cuts AS (SELECT unnest([0.5, 0.7, 0.9]) AS cut)
SELECT method, repeat, cut::DOUBLE AS cut, avg(CASE WHEN score >= cut THEN 1.0 ELSE 0.0 END) AS value
FROM v CROSS JOIN cuts GROUP BY method, repeat, cut
"""

METRICS_BY_METHOD_SQL = f"""
WITH acc AS ({ACCURACY_SQL}), auc AS ({AUC_SQL}), ber AS ({BER_SQL}), f1 AS ({F1_SQL}),
mae AS ({MAE_SQL}), mse AS ({MSE_SQL}), r2 AS ({R2_SQL}), cor AS ({CORRELATION_SQL})
SELECT method, repeat, 'acc' AS metric, value FROM acc
UNION ALL SELECT method, repeat, 'auc', value FROM auc
UNION ALL SELECT method, repeat, 'ber', value FROM ber
UNION ALL SELECT method, repeat, 'f1_score', value FROM f1
UNION ALL SELECT method, repeat, 'mae', value FROM mae
UNION ALL SELECT method, repeat, 'mse', value FROM mse
UNION ALL SELECT method, repeat, 'r2_score', value FROM r2
UNION ALL SELECT method, repeat, 'correlation', value FROM cor
"""

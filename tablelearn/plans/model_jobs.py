"""Model jobs: fit a model on the examples of one dataset and score them.

Each job selects the distinct, well-formed rows of its dataset, fits with the
library defaults and returns the rows with their labels and predictions.
The ``fit_score_*`` jobs hold out ``row_id % 5 = 0``, send malformed rows to a
quarantine table, and write parameters, statistics and held-out predictions
to a fresh folder of the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.operators import kernels, linear_models, networks
from tablelearn.operators.evaluation import score_counts
from tablelearn.operators.gradient import FitSpec, fit_many
from tablelearn.operators.linear_models import LinearModel, Scaling
from tablelearn.session import cut_lineage, fresh_output
from tablelearn.sources.tables import (
    CLASSIFICATION_CLASSES, CLASSIFICATION_WIDTH, REGRESSION_WIDTH, classification_rows, clean_array, dedupe, finite, read_table,
    regression_rows,
)

UPDATE_RULE_NAMES = ("sgd", "momentum", "nesterov", "rmsprop", "adam")


def screening_rows(spark: SparkSession, root: str) -> DataFrame:
    return classification_rows(spark, root, "screening").filter(F.col("label").isin(0, 1))


def _classified(rows: DataFrame, model) -> DataFrame:
    return rows.select("row_id", F.col("label").cast("int").alias("label"),
                       model.probability().alias("probability"), model.prediction().cast("int").alias("prediction"))


def _regressed(rows: DataFrame, model) -> DataFrame:
    return rows.select("row_id", F.col("target").alias("label"), model.prediction().alias("prediction"))


# ---------------------------------------------------------------- training-row jobs

def logistic_regression(spark: SparkSession, root: str) -> DataFrame:
    """Logistic regression on screening rows: training-row probabilities and labels."""
    rows = screening_rows(spark, root)
    return _classified(rows, linear_models.fit_logistic_regression(rows))


def linear_svc(spark: SparkSession, root: str) -> DataFrame:
    """Hinge-loss linear classifier on the screening rows: training-row probabilities and labels."""
    rows = screening_rows(spark, root)
    return _classified(rows, linear_models.fit_linear_svc(rows))


def linear_regression(spark: SparkSession, root: str) -> DataFrame:
    """Absolute-error linear regression on housing rows, predictions on the target scale."""
    rows = regression_rows(spark, root, "housing")
    return _regressed(rows, linear_models.fit_linear_regression(rows))


def linear_svr(spark: SparkSession, root: str) -> DataFrame:
    """Epsilon-insensitive linear regression on the housing rows, predictions on the target scale."""
    rows = regression_rows(spark, root, "housing")
    return _regressed(rows, linear_models.fit_linear_svr(rows))


def kernel_svc(spark: SparkSession, root: str) -> DataFrame:
    """Kernel support-vector classifier on the screening rows: training-row probabilities, labels and basis kind."""
    rows = screening_rows(spark, root)
    model = kernels.fit_kernel_svc(rows)
    return _classified(rows, model).withColumn("exact_basis", F.lit(model.exact_basis))


def kernel_svr(spark: SparkSession, root: str) -> DataFrame:
    """Kernel support-vector regression on the curve rows, predictions on the target scale."""
    rows = regression_rows(spark, root, "curve")
    model = kernels.fit_kernel_svr(rows)
    return _regressed(rows, model).withColumn("exact_basis", F.lit(model.exact_basis))


def mlp_regressor(spark: SparkSession, root: str) -> DataFrame:
    """Network regressor on the curve rows, predictions on the target scale."""
    rows = regression_rows(spark, root, "curve")
    return _regressed(rows, networks.fit_mlp_regressor(rows))


def mlp_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Softmax network on the glyph rows: training-row probabilities and classes."""
    rows = classification_rows(spark, root, "glyphs")
    return _classified(rows, networks.fit_mlp_classifier(rows))


def mlp_multi_output(spark: SparkSession, root: str) -> DataFrame:
    """The network regressor on the cubic rows' three-output targets: per row the
    true and predicted arrays and the absolute error of each output."""
    rows = regression_rows(spark, root, "cubic", with_target=False).filter(clean_array("targets", 3))
    model = networks.fit_mlp_multi_output(rows)
    out = rows.select("row_id", F.col("targets").alias("labels"), model.prediction().alias("predictions"))
    return out.withColumn("errors", F.zip_with("labels", "predictions", lambda a, b: F.abs(a - b)))


def kernel_class_means(spark: SparkSession, root: str, dataset: str = "petals", kernel: str = "rbf") -> DataFrame:
    """How similar every row of a dataset is to each class: the kernel value against the class's mean features."""
    rows = classification_rows(spark, root, dataset, labeled=False).filter(F.forall("features", lambda x: F.abs(x) < float("inf")))
    return kernels.kernel_class_means(rows, CLASSIFICATION_CLASSES[dataset], kernel)


def _rule_losses(spark: SparkSession, model: str, table: DataFrame, objective, lr: float, epoch: int) -> DataFrame:
    specs = [FitSpec(objective(), rule, lr, epoch) for rule in UPDATE_RULE_NAMES]
    out = None
    for rule, fit in zip(UPDATE_RULE_NAMES, fit_many(table, specs, record_losses=True)):
        losses = fit.losses(spark).select(F.lit(model).alias("model"), F.lit(rule).alias("optimizer"), "epoch",
                                          "shard", "step", "loss")
        out = losses if out is None else out.unionByName(losses)
    return out


def gradient_training(spark: SparkSession, root: str, lr: float = 0.1, epoch: int = 20) -> DataFrame:
    """Batch losses under every update rule of logistic regression on the screening
    rows and of absolute-error linear regression on the housing rows; the five
    fits of a model train in the same passes over one table:
    ``model, optimizer, epoch, shard, step, loss``."""
    clf = linear_models.materialize(screening_rows(spark, root), "row_id", "features", "label")
    clf_scaling = linear_models.fit_scaling(clf)
    clf_table = linear_models.training_table(clf, clf_scaling, F.col("label"))
    reg = linear_models.materialize(regression_rows(spark, root, "housing"), "row_id", "features", "target")
    reg_scaling = linear_models.fit_scaling(reg, target="target")
    reg_table = linear_models.training_table(reg, reg_scaling, reg_scaling.target("target"))
    return _rule_losses(spark, "logistic_regression", clf_table, linear_models.LogisticObjective, lr, epoch).unionByName(
        _rule_losses(spark, "linear_regression", reg_table, linear_models.AbsoluteErrorRegression, lr, epoch))


# ---------------------------------------------------------------- scoring with given parameters

def predict_value_column(features, means, stds, weights, bias, y_mean, y_std):
    """``(sum_j ((x_j - mean_j)/(std_j + 1e-8)) w_j + b) * y_std + y_mean``."""
    model = LinearModel("regression", list(weights), float(bias), Scaling(list(means), list(stds), y_mean, y_std))
    return model.prediction(features)


def predict_probability_column(features, means, stds, weights, bias, rule: str = "logistic"):
    model = LinearModel(rule, list(weights), float(bias), Scaling(list(means), list(stds)))
    return model.probability(features)


def predict_value(spark: SparkSession, root: str) -> DataFrame:
    """Score every well-formed housing row (targets not needed) with a linear model
    fitted on the rows that have a target."""
    model = linear_models.fit_linear_regression(regression_rows(spark, root, "housing"))
    rows = regression_rows(spark, root, "housing", with_target=False)
    s = model.scaling
    return rows.select("row_id", predict_value_column(F.col("features"), s.mean, s.std, model.weights, model.bias,
                                                      s.y_mean, s.y_std).alias("prediction"))


def predict_probability(spark: SparkSession, root: str, rule: str = "logistic") -> DataFrame:
    """Probability pairs for every well-formed screening row from a fitted classifier."""
    rows = classification_rows(spark, root, "screening", labeled=False)
    if rule == "kernel_svc":
        return rows.select("row_id", kernels.fit_kernel_svc(screening_rows(spark, root)).probability().alias("probability"))
    fit = linear_models.fit_logistic_regression if rule == "logistic" else linear_models.fit_linear_svc
    model = fit(screening_rows(spark, root))
    s = model.scaling
    return rows.select("row_id", predict_probability_column(F.col("features"), s.mean, s.std, model.weights,
                                                            model.bias, rule).alias("probability"))


# ---------------------------------------------------------------- fit, hold out, score, write

def _split_valid(df: DataFrame, valid) -> tuple[DataFrame, DataFrame]:
    flagged = df.withColumn("__ok", F.coalesce(valid, F.lit(False)))
    return flagged.filter("__ok").drop("__ok"), flagged.filter(~F.col("__ok")).drop("__ok")


def _write_report(spark: SparkSession, out_dir: str, values: dict) -> None:
    """Held-out measures as a small ``metric, value`` table next to the predictions."""
    rows = [(k, None if v is None else float(v)) for k, v in values.items()]
    spark.createDataFrame(rows, "metric string, value double").coalesce(1).write.parquet(f"{out_dir}/report")


def _auc(scored: DataFrame) -> float:
    ranked = score_counts(scored.withColumn("__g", F.lit(1)), ["__g"], F.col("label") == 1)
    r = ranked.agg(F.sum(F.col("pos") * (F.col("neg_below") + F.lit(0.5) * F.col("neg"))).alias("w"),
                   F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    return float(r["w"]) / (r["P"] * r["N"]) if r["P"] and r["N"] else float("nan")


def fit_score_logistic_to(labeled_rows: DataFrame, out_dir: str, holdout_mod: int = 5) -> dict:
    """Fit on the training rows, tune the cut on them, score the held-out rows and
    write ``quarantine``, ``parameters`` and ``predictions`` below ``out_dir``."""
    rows = cut_lineage(dedupe(labeled_rows.filter("dataset = 'screening'"), "row_id"))
    valid = F.col("label").isin(0, 1) & clean_array("features", CLASSIFICATION_WIDTH["screening"])
    good, bad = _split_valid(rows, valid)
    bad.write.parquet(f"{out_dir}/quarantine")
    held = (F.col("row_id") % holdout_mod) == 0
    train, test = good.filter(~held), good.filter(held)
    model = linear_models.fit_logistic_regression(train)
    model.parameters(train.sparkSession).write.parquet(f"{out_dir}/parameters")
    scored = test.select("row_id", F.col("label").cast("int").alias("label"), model.probability().alias("probability"),
                         model.prediction().cast("int").alias("prediction"),
                         F.lit(model.threshold).cast("double").alias("threshold"))
    scored.write.parquet(f"{out_dir}/predictions")
    written = train.sparkSession.read.parquet(f"{out_dir}/predictions")
    acc = written.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    auc = _auc(written.select(F.col("probability")[1].alias("score"), "label"))
    _write_report(train.sparkSession, out_dir, {"accuracy": acc, "auc": auc, "threshold": model.threshold})
    return {"predictions": f"{out_dir}/predictions", "accuracy": acc, "auc": auc, "threshold": model.threshold}


def fit_score_linear_regression_to(target_rows: DataFrame, out_dir: str, holdout_mod: int = 5) -> dict:
    rows = cut_lineage(dedupe(target_rows.filter("dataset = 'housing'"), "row_id"))
    valid = finite("target") & clean_array("features", REGRESSION_WIDTH["housing"])
    good, bad = _split_valid(rows, valid)
    bad.write.parquet(f"{out_dir}/quarantine")
    held = (F.col("row_id") % holdout_mod) == 0
    train, test = good.filter(~held), good.filter(held)
    model = linear_models.fit_linear_regression(train)
    model.parameters(train.sparkSession).write.parquet(f"{out_dir}/parameters")
    test.select("row_id", F.col("target").alias("label"), model.prediction().alias("prediction")).write.parquet(
        f"{out_dir}/predictions")
    written = train.sparkSession.read.parquet(f"{out_dir}/predictions")
    mae = written.agg(F.avg(F.abs(F.col("label") - F.col("prediction")))).first()[0]
    _write_report(train.sparkSession, out_dir, {"mae": mae})
    return {"predictions": f"{out_dir}/predictions", "mae": mae}


def fit_score_logistic(spark: SparkSession, root: str) -> DataFrame:
    """Fit on the screening rows not held out, write the model and held-out predictions, return the predictions."""
    report = fit_score_logistic_to(read_table(spark, root, "labeled_rows"), fresh_output(spark, "fit_score_logistic"))
    return spark.read.parquet(report["predictions"])


def fit_score_linear_regression(spark: SparkSession, root: str) -> DataFrame:
    """Fit on the housing rows not held out, write the model and held-out predictions, return the predictions."""
    report = fit_score_linear_regression_to(read_table(spark, root, "target_rows"),
                                            fresh_output(spark, "fit_score_linear_regression"))
    return spark.read.parquet(report["predictions"])


import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tablelearn.operators.linear_models import fit_linear_svc, fit_logistic_regression
from tablelearn.plans import custom_jobs, model_jobs
from tablelearn.sources.tables import classification_rows, regression_rows


def _majority_share(pdf):
    return pdf["label"].value_counts(normalize=True).max()


def _auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def _median_mae(pdf):
    med = float(np.median(pdf["label"]))
    return float(np.mean(np.abs(pdf["label"] - med)))


@pytest.mark.parametrize("job", [model_jobs.logistic_regression, model_jobs.linear_svc, model_jobs.kernel_svc],
                         ids=lambda j: j.__name__)
def test_binary_classifier_laws(spark, sf01, job):
    pdf = job(spark, sf01).toPandas()
    screening = classification_rows(spark, sf01, "screening").filter(F.col("label").isin(0, 1))
    assert len(pdf) == screening.count() and pdf["row_id"].is_unique
    probs = np.stack(pdf["probability"].to_numpy())
    assert np.allclose(probs.sum(1), 1.0) and (probs >= 0).all()
    cut_ok = pdf.groupby("prediction")["probability"].apply(lambda s: np.stack(s.to_numpy())[:, 1])
    if len(cut_ok) == 2:
        assert cut_ok[1].min() >= cut_ok[0].max()
    acc = float((pdf["label"] == pdf["prediction"]).mean())
    assert acc >= _majority_share(pdf)
    assert _auc(pdf["label"], probs[:, 1]) > 0.5


def test_kernel_svc_reports_its_basis(spark, sf01):
    pdf = model_jobs.kernel_svc(spark, sf01).select("exact_basis").distinct().toPandas()
    assert list(pdf["exact_basis"]) == [True]


@pytest.mark.parametrize("job,dataset", [(model_jobs.linear_regression, "housing"), (model_jobs.linear_svr, "housing"),
                                         (model_jobs.kernel_svr, "curve"), (model_jobs.mlp_regressor, "curve"),
                                         (custom_jobs.custom_objective, "housing")],
                         ids=lambda j: getattr(j, "__name__", str(j)))
def test_regressor_laws(spark, sf01, job, dataset):
    pdf = job(spark, sf01).toPandas()
    assert len(pdf) == regression_rows(spark, sf01, dataset).count()
    assert np.isfinite(pdf["prediction"]).all()
    assert float(np.mean(np.abs(pdf["label"] - pdf["prediction"]))) <= _median_mae(pdf)


def test_mlp_classifier_laws(spark, sf01):
    pdf = model_jobs.mlp_classifier(spark, sf01).toPandas()
    probs = np.stack(pdf["probability"].to_numpy())
    assert probs.shape[1] == 10 and np.allclose(probs.sum(1), 1.0) and (probs >= 0).all()
    assert (probs.argmax(1) == pdf["prediction"]).all()
    assert float((pdf["label"] == pdf["prediction"]).mean()) > _majority_share(pdf)


def test_kernel_probabilities_come_from_the_kernel_model(spark, sf01):
    kernel = {r.row_id: r.probability for r in model_jobs.predict_probability(spark, sf01, "kernel_svc").collect()}
    linear = {r.row_id: r.probability for r in model_jobs.predict_probability(spark, sf01, "linear_svc").collect()}
    assert kernel.keys() == linear.keys() and kernel != linear
    assert all(abs(sum(p) - 1) < 1e-9 for p in kernel.values())


def test_fit_score_logistic_writes_and_holds_out(spark, sf01):
    from tablelearn.session import fresh_output
    from tablelearn.sources.tables import read_table

    out = fresh_output(spark, "test_fit_score")
    report = model_jobs.fit_score_logistic_to(read_table(spark, sf01, "labeled_rows"), out)
    pred = spark.read.parquet(report["predictions"]).toPandas()
    assert (pred["row_id"] % 5 == 0).all() and pred["threshold"].nunique() == 1
    assert report["accuracy"] >= _majority_share(pred) and report["auc"] > 0.5
    assert spark.read.parquet(f"{out}/quarantine").count() > 0
    assert spark.read.parquet(f"{out}/parameters").count() == 31


def test_predict_value_formula(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, -1.0])], "row_id long, features array<double>")
    col = model_jobs.predict_value_column(F.col("features"), [1.0, 0.0], [2.0, 1.0], [0.5, -1.0], 0.25, 10.0, 3.0)
    got = {r.row_id: r.p for r in df.select("row_id", col.alias("p")).collect()}
    z1 = (0.0 / (2 + 1e-8)) * 0.5 + (2.0 / (1 + 1e-8)) * -1.0 + 0.25
    assert got[1] == pytest.approx(z1 * 3 + 10)


def test_multi_output_network_beats_the_median_on_every_output(spark, sf01):
    pdf = model_jobs.mlp_multi_output(spark, sf01).toPandas()
    labels, errors = np.stack(pdf["labels"].to_numpy()), np.stack(pdf["errors"].to_numpy())
    assert labels.shape[1] == 3 and np.isfinite(errors).all()
    assert (errors.mean(0) < np.abs(labels - np.median(labels, 0)).mean(0)).all()


def test_gradient_training_records_every_step_and_lowers_the_loss(spark, sf01):
    pdf = model_jobs.gradient_training(spark, sf01, epoch=5).toPandas()
    assert set(pdf["optimizer"]) == set(model_jobs.UPDATE_RULE_NAMES)
    rows = {"logistic_regression": classification_rows(spark, sf01, "screening").filter(F.col("label").isin(0, 1)).count(),
            "linear_regression": regression_rows(spark, sf01, "housing").count()}
    for (model, rule), part in pdf.groupby(["model", "optimizer"]):
        assert len(part) == 5 * math.ceil(rows[model] / 32)
        by_epoch = part.groupby("epoch")["loss"].mean()
        assert by_epoch.iloc[-1] < by_epoch.iloc[0], (model, rule)


def test_categorical_naive_bayes(spark, sf01):
    """Against indicator counts in NumPy; renamed categories change nothing."""
    from tablelearn.operators.bayes_jobs import categorical_nb_job
    from tablelearn.operators.naive_bayes import categorical_nb_predict

    rows = classification_rows(spark, sf01, "glyphs").toPandas()
    x, y, apart = np.array(rows["features"].tolist()), rows["label"].to_numpy(), rows["row_id"].to_numpy() % 5 == 0
    scores = np.tile([np.log((y[~apart] == c).mean()) for c in range(10)], (apart.sum(), 1))
    kinds = sum(len(np.unique(column)) for column in x[~apart].T)
    for position in range(64):
        for value in np.unique(x[~apart, position]):
            counts = np.array([((x[~apart, position] == value) & (y[~apart] == c)).sum() for c in range(10)])
            totals = np.array([64 * (y[~apart] == c).sum() + kinds for c in range(10)])
            scores[x[apart, position] == value] += np.log((counts + 1) / totals)
    expected = np.exp(scores - scores.max(axis=1, keepdims=True))
    expected /= expected.sum(axis=1, keepdims=True)
    found = categorical_nb_job(spark, sf01).toPandas().set_index("row_id").loc[rows["row_id"][apart]]
    assert np.allclose(np.array(found["probability"].tolist()), expected)
    assert (found["prediction"] == scores.argmax(axis=1)).all()
    renamed = classification_rows(spark, sf01, "glyphs").withColumn("features", F.transform("features", lambda v: 100 - 3 * v))
    again = categorical_nb_predict(renamed.filter("row_id % 5 > 0 AND label < 9"), renamed.filter("row_id % 5 = 0"), 10)
    assert again.filter("probability[9] != 0 OR prediction = 9").count() == 0

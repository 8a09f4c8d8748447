"""Reviews of stored predictions and the price model."""

import numpy as np
import pytest

from tablelearn.plans import method_reviews as reviews
from tablelearn.plans.price_model import price_model_job
from tests.oracle import assert_same

CASES = [
    (reviews.site_leaderboard_job, reviews.SITE_LEADERBOARD_SQL, ["dataset", "site", "method"]),
    (reviews.suspect_labels_job, reviews.SUSPECT_LABELS_SQL, ["row_id"]),
    (reviews.user_metric_leaderboard, reviews.USER_METRIC_LEADERBOARD_SQL, ["metric", "method"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_reviews_match_sql(spark, sf01, odd, job, sql, key):
    for root in (sf01, odd):
        assert_same(job(spark, root), sql, root, key_cols=key)


def test_suspect_label_small_case(spark):
    """Two methods say 1, one says 0 after its own majority: the label 0 is doubted, the label 1 is not."""
    votes = [("a", 1.0), ("a", 1.0), ("a", 0.0), ("b", 1.0), ("c", 0.0), ("c", 1.0)]
    scored = spark.createDataFrame([(row, "petals", m, 0, float(row), p) for row in (0, 1) for m, p in votes] + [(2, "petals", "a", 0, 0.0, float("nan"))],
                                   "row_id long, dataset string, method string, repeat int, label double, prediction double")
    labeled = spark.createDataFrame([(i, "petals", None, i) for i in (0, 0, 1, 2)], "row_id long, dataset string, site string, label int")
    assert [tuple(r) for r in reviews.suspect_labels(scored, labeled).collect()] == [(0, "petals", None, 0, 1, 3, pytest.approx(2 / 3))]

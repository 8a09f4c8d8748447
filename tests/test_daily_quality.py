"""Daily quality: values, smoothing and continuation."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tablelearn.plans import daily_quality as quality
from tablelearn.sources.tables import read_table
from tests.oracle import assert_same


def test_daily_values_match_sql(spark, sf01, odd):
    for root in (sf01, odd):
        assert_same(quality.daily_values(read_table(spark, root, "scored_rows")), quality.DAILY_VALUES_SQL, root, key_cols=["dataset", "method", "day"])


def test_adding_days_equals_one_run(spark, sf001):
    whole = {(r.dataset, r.method, r.day): r for r in quality.daily_quality_job(spark, sf001, 0.8).collect()}
    scored = read_table(spark, sf001, "scored_rows")
    store = os.path.join(tempfile.mkdtemp(prefix="quality-test-"), "store")
    for until in ("2026-03-20", "2026-05-02", "2026-05-02", "2026-12-31"):
        quality.add_days(scored.filter(F.to_date("scored_at") <= until), store, 0.8)
    stepwise = {(r.dataset, r.method, r.day): r for r in quality.read_days(spark, store).collect()}
    assert stepwise.keys() == whole.keys() and len(whole) == quality.read_days(spark, store).count()
    smoothed = {}
    for key in sorted(whole):
        value = whole[key].value
        expected = smoothed[key[:2]] = value if key[:2] not in smoothed else 0.2 * value + 0.8 * smoothed[key[:2]]
        assert whole[key].smoothed == pytest.approx(expected) == pytest.approx(stepwise[key].smoothed)

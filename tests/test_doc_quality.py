from tablelearn.plans.doc_quality import DOC_QUALITY_SQL, doc_quality_nb
from tests.oracle import assert_same


def test_doc_quality_matches_sql(spark, sf01):
    df = doc_quality_nb(spark, sf01)
    assert_same(df, DOC_QUALITY_SQL, sf01, key_cols=["doc_id"])


def test_doc_quality_held_out_accuracy(spark, sf01):
    rows = doc_quality_nb(spark, sf01).collect()
    assert len(rows) == 76
    assert sum(r.label == r.prediction for r in rows) == 74

"""How the stages of the corpus pipeline run."""

import pyarrow as pa

import corpus_pipeline


def test_stages_get_texts_in_small_batches(spark, tmp_path, monkeypatch):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.range(7000, numPartitions=1).selectExpr("id as doc_id", "'made up' as text").write.parquet(f"{tmp_path}/documents.parquet")

    def sizes(spark, docs, root):
        return docs.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"rows": [len(b)]}) for b in batches), "rows long")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", corpus_pipeline.in_small_batches(sizes))])
    rows = [r.rows for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sum(rows) == 7000 and max(rows) <= corpus_pipeline.BATCH_ROWS
    assert spark.conf.get(setting) == before

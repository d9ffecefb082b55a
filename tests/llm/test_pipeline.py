"""The corpus pipeline over tables with odd rows."""

import corpus_pipeline


def test_stages_keep_columns_and_pack_what_is_left(spark, data_root, scratch):
    base = f"{data_root}/odd"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, base).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        assert docs.columns == columns and 0.5 * before < docs.count() <= before
        before = docs.count()
    packed = corpus_pipeline.run(spark, base)
    assert packed.select("doc_id").distinct().count() == before

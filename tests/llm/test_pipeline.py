"""The corpus pipeline on a small table with odd rows."""

import corpus_pipeline


def test_stages_keep_the_columns_and_the_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 400")
    odd = spark.createDataFrame([(None, None, None, None, None), (None, "", "en", "s", 0), (5000, " ", None, None, 1)], docs.schema)
    docs = docs.union(odd).union(docs.where("doc_id = 3")).selectExpr("*", "1 AS toxicity", "2 AS block")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder).cache()
        assert left.columns == docs.columns, name
        assert 0.7 * docs.count() < left.count() <= docs.count(), name
        docs = left
    assert docs.where("doc_id = 3").count() <= 1
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_near_duplicates_are_rows_not_ids(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(80)) for x in "abc")
    rows = [(1, a), (1, b), (1, b), (2, a), (None, b), (None, c), (None, c)]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {tuple(r) for r in left.collect()} == {(1, a), (1, b), (None, c)} and left.count() == 3

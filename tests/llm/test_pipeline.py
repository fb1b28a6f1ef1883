import corpus_pipeline
from tests.llm import rows
from tests.llm.test_toxicity import labelled


def test_stages_work_on_what_is_left(spark, tmp_folder):
    docs, labels = labelled(spark)
    clean = docs.where("doc_id = 1").first().text
    odd = [(1000, None, None, None), (1001, "", "en", None), *((2000 + i, clean, "en", "h") for i in range(20))]
    docs.union(rows.documents(spark, odd)).write.parquet(f"{tmp_folder}/documents.parquet")
    labels.write.parquet(f"{tmp_folder}/labels.parquet")
    kept = spark.read.parquet(f"{tmp_folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.count(), stage(spark, kept, tmp_folder)
        assert kept.columns == corpus_pipeline.COLUMNS and 0 < kept.count() < before
    tokens = corpus_pipeline.run(spark, tmp_folder)
    assert tokens.columns == ["doc_id", "ids", "offsets"]
    assert {r.doc_id for r in tokens.collect()} == {r.doc_id for r in kept.collect()}


def test_empty_table_and_unknown_languages(spark, tmp_folder):
    docs, labels = labelled(spark, 40)
    labels.write.parquet(f"{tmp_folder}/labels.parquet")
    docs.limit(0).write.parquet(f"{tmp_folder}/documents.parquet")
    assert corpus_pipeline.run(spark, tmp_folder).collect() == []
    unnamed = docs.withColumn("lang", docs.lang.substr(9, 0)).replace("", None, "lang")
    assert corpus_pipeline.drop_unknown_language(spark, unnamed, tmp_folder).count() == docs.count()


def test_missing_and_repeated_ids(spark, tmp_folder):
    # Made-up texts: three rows share an id and a text, others have no id.
    docs, labels = labelled(spark)
    labels.write.parquet(f"{tmp_folder}/labels.parquet")
    clean = docs.where("doc_id = 1").first().text
    odd = rows.documents(spark, [*((5000, clean, "en", "h") for _ in range(3)), *((None, clean, "en", "h") for _ in range(2))])
    kept = docs.union(odd)
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_unknown_language):
        kept = stage(spark, kept, tmp_folder)
        assert kept.where("doc_id = 5000").count() == 3 and kept.where("doc_id IS NULL").count() == 2
    alone = corpus_pipeline.drop_near_duplicates(spark, odd, tmp_folder)
    assert [r.doc_id for r in alone.collect()] == [5000]

"""The stages in a row: what each drops, and that the rest arrives whole. The secret is made up."""

import corpus_pipeline


def test_stages_take_effect(spark, data_root, scratch_dir):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    before, seen = docs, {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, before, f"{data_root}/sf0.001")
        out.write.parquet(f"{scratch_dir}/{number}")
        before = seen[name] = spark.read.parquet(f"{scratch_dir}/{number}")
    counts = [seen[name].select("doc_id").distinct().count() for name, _ in corpus_pipeline.STAGES]
    assert docs.count() > counts[0] > counts[1] > counts[2] == counts[3] == counts[4] > 0.5 * docs.count()
    assert all(seen[name].columns == docs.columns for name, _ in corpus_pipeline.STAGES[:-1])
    assert seen["secret scans"].where(r"text rlike 'token = \"[0-9a-f]+'").count() == 0
    assert seen["secret scans"].where("n_chars != length(text)").count() == 0


def test_empty_documents(spark, data_root):
    none = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, f"{data_root}/sf0.001").count() == 0

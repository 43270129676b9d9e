from collections import Counter

import corpus_pipeline
from ledgerlens.llm.tables import read_corpus


def test_every_stage_works_on_what_the_one_before_kept(spark, sf001, tmp_path):
    docs = read_corpus(spark, sf001)
    columns, ids = docs.columns, [Counter(r.doc_id for r in docs.select("doc_id").collect())]
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf001).write.parquet(str(tmp_path / str(k)))
        docs = spark.read.parquet(str(tmp_path / str(k)))
        ids.append(Counter(r.doc_id for r in docs.select("doc_id").collect()))
        assert docs.columns == columns or k == len(corpus_pipeline.STAGES) - 1
    everything, good, exact, near, mixed, packed = ids
    assert everything > good > exact > near
    assert set(near) > set(mixed) and max(mixed.values()) == 2
    assert set(packed) == set(mixed)
    again = Counter(r.doc_id for r in corpus_pipeline.run(spark, sf001).select("doc_id").collect())
    assert again == packed


def test_odd_and_empty_tables(spark, odd, tmp_path):
    import shutil

    shutil.copy(f"{odd}/documents.parquet", tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
    read_corpus(spark, odd).limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0

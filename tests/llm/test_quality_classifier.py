import numpy as np

from ledgerlens.llm.quality_classifier import FEATURES, corpus_quality_scores, score, train
from ledgerlens.llm.tables import read_corpus


def test_held_out_accuracy(spark, sf001):
    labels = {r.doc_id: r.quality for r in read_corpus(spark, sf001, "labels").collect()}
    scores = corpus_quality_scores(spark, sf001).collect()
    assert len(scores) == read_corpus(spark, sf001).count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scores)
    test = [r for r in scores if r.held_out and r.doc_id in labels]
    good, bad = ([r for r in test if labels[r.doc_id] == k] for k in (1, 0))
    right = [np.mean([r.predicted == k for r in rows]) for k, rows in ((1, good), (0, bad))]
    assert np.mean(right) > 0.85, right
    assert np.mean([g.score > b.score for g in good for b in bad]) > 0.95


def test_odd_rows(spark):
    rows = [(1, "fine words here"), (1, "fine words here"), (2, None), (3, ""), (None, "### " * 9000), (4, "\n \t"), (5, "é")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, label string")
    examples = docs.where("doc_id is null or doc_id = 1").selectExpr("doc_id", "text", "if(doc_id is null, 0, 1) as label")
    found = score(docs, train(examples)).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r.score for r in found}
    assert by_id[1] > 0.5 > by_id[None] and by_id[2] == by_id[3] == by_id[4]
    assert {r.score for r in score(docs, train(examples.limit(0))).collect()} == {0.5}
    assert score(docs.limit(0), np.zeros(FEATURES)).count() == 0

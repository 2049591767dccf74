import numpy as np
from pyspark.sql import functions as F

from helpers import sf_dir
from panelcast.llm import quality_crf


def test_chain_marginals_match_enumeration():
    scores, agree = np.array([0.3, -1.2, 2.0, 0.1, -0.4]), 0.8
    forward, backward = quality_crf.chain(scores, np.array([5]), agree)
    weights = {}
    for labels in np.ndindex(*[2] * 5):
        same = sum(a == b for a, b in zip(labels, labels[1:]))
        weights[labels] = np.exp(np.dot(labels, scores) + agree * same)
    exact = [sum(w for y, w in weights.items() if y[i]) / sum(weights.values()) for i in range(5)]
    assert np.allclose(1 / (1 + np.exp(-(forward + backward - scores))), exact)


def test_score_does_not_depend_on_the_batch():
    model = quality_crf.fit(["fine words here.\nmore of them."] * 5 + ["$$$ ###\n%%%"] * 5, [1] * 5 + [0] * 5)
    texts = ["", "one line", "a\n\nb\n", "$$$ ###", "é " * 4000 + "\n" * 50]
    together = quality_crf.score(texts, model)
    assert np.allclose(together, [quality_crf.score([t], model)[0] for t in texts])
    assert ((0 <= together) & (together <= 1)).all() and together[1] > 0.5 > together[3]


def test_held_out_documents_are_told_apart(spark):
    path = sf_dir("sf0.01")
    scored = quality_crf.document_quality(spark, path)
    labels = spark.read.parquet(f"{path}/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert len(rows) > 50
    assert sum(r[0] == r[1] for r in rows) / len(rows) > 0.95


def test_odd_rows_and_labels(spark, documents):
    docs = documents([(1, None), (2, ""), (None, "words"), (3, "x"), (3, "x")]).withColumn("score", F.lit("s"))
    nobody = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    kept = quality_crf.keep_good(docs, nobody)
    assert kept.columns == docs.columns and kept.count() == 5
    assert quality_crf.keep_good(docs.limit(0), nobody).count() == 0

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import class_ngrams as cn


def test_exchange_finds_alternating_classes():
    rng, words = np.random.default_rng(3), 40
    bigrams = np.zeros((words + 2, words + 2))
    for _ in range(20000):
        a = rng.integers(words)
        b = 2 * rng.integers(words // 2) + (1 - a % 2)      # even words follow odd ones
        bigrams[a, b] += 1
    member = cn.exchange_classes(bigrams, classes=2)
    assert len(set(member[:words:2])) == len(set(member[1:words:2])) == 1
    assert member[0] != member[1]


@pytest.mark.parametrize("frequent", [cn.FREQUENT_WORDS, 6])
def test_scores_match_plain_counts_and_beat_them(documents, monkeypatch, frequent):
    monkeypatch.setattr(cn, "FREQUENT_WORDS", frequent)
    rng = random.Random(9)
    texts = ["", None, *(" ".join(rng.choice(["the", "A"]) + " " + rng.choice(["dog", "cat", "sun", f"x{rng.randrange(40)}"])
                                  for _ in range(rng.randint(1, 60))) for _ in range(200))]
    docs = documents([*enumerate(texts), (5, texts[5])]).withColumn("score", F.lit("clashing name"))
    rows = cn.score_documents(docs, F.col("doc_id") % 4 != 0).collect()
    said = {i: (t or "").lower().split() + ["<end>"] for i, t in enumerate(texts)}
    counts = Counter(w for i in [*said, 5] if i % 4 for w in said[i])
    total, kinds = sum(counts.values()), len(counts)
    assert len(rows) == len(texts) + 1
    for r in rows:
        words = said[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            len(words), sum(counts[w] > 0 for w in words), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words))
    held = [r for r in rows if r["doc_id"] % 4 == 0]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


@pytest.mark.parametrize("frequent", [cn.FREQUENT_WORDS, 6])
def test_words_outside_the_core_get_classes(documents, monkeypatch, frequent):
    monkeypatch.setattr(cn, "CLUSTERED_WORDS", 10)
    monkeypatch.setattr(cn, "FREQUENT_WORDS", frequent)
    rng = random.Random(5)
    # Made-up sentences: nouns x0.. follow "the", verbs y0.. follow "we"; only the first few are in the core.
    pairs = [("the", "x", "is"), ("we", "y", "it")]
    texts = [" ".join(f"{a} {b}{rng.randrange(rng.randint(1, 30))} {c}" for a, b, c in rng.choices(pairs, k=20)) for _ in range(100)]
    swapped = [" ".join(f"{a} {b}{i} {c}" for i in range(8, 20)) for a, b, c in (*pairs, ("the", "y", "is"), ("we", "x", "it"))]
    docs = documents([*enumerate(texts), *enumerate(swapped, 1000)])
    score = {r["doc_id"]: r["score"] for r in cn.score_documents(docs, F.col("doc_id") < 1000).collect()}
    assert min(score[1000], score[1001]) > max(score[1002], score[1003]) + 20


def test_frequency_cut_keeps_within_its_limit(spark):
    counts = [1] * 500 + [2] * 90 + [3, 3, 7, 40, 41, 1000]
    table = spark.createDataFrame([(str(i).encode(), n) for i, n in enumerate(counts)], "word binary, n long")
    for limit, cut in ((10_000, 1), (596, 1), (595, 2), (95, 3), (6, 3), (5, 7), (1, 1000)):
        assert cn.frequency_cut(table, limit) == cut
    assert cn.frequency_cut(table, 0) > 1000 and cn.frequency_cut(table.limit(0), 5) > 1000


def test_nothing_to_learn_from(documents):
    docs = documents([(1, "some words"), (None, None)])
    for r in cn.score_documents(docs, F.lit(False)).collect():
        assert (r["n_known"], r["train_tokens"], r["base_score"]) == (0, 0, 0.0) and math.isfinite(r["score"])
    assert cn.score_documents(docs.limit(0), F.lit(True)).count() == 0

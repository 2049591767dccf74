import pytest
from pyspark.sql import functions as F

from panelcast.llm import curriculum_mix
from panelcast.llm.corpus import word_count


def plain_targets(sizes):
    """Deal by weight and reshare whatever exceeds a source's cap, until nothing does."""
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    total, full = 1.5 * sum(sizes.values()), {}
    while True:
        rest = {s: w for s, w in weights.items() if s not in full}
        left = total - sum(full.values())
        share = {s: left * w / sum(rest.values()) for s, w in rest.items()}
        over = {s: 2.0 * sizes[s] for s in rest if share[s] > 2 * sizes[s]}
        if not over:
            return full | share
        full |= over


def test_targets_shares_and_copies(documents):
    rows = [(i, "w " * (1 + i % 7), s) for i, s in enumerate(
        ["a"] * 300 + ["b"] * 40 + ["c"] * 90 + [""] * 10 + [None] * 25 + ["é"] * 5)]
    docs = documents(rows)
    placed = curriculum_mix.training_positions(docs, word_count(F.col("text"))).select(
        "doc.source", "size", "source_size", "target", F.size("positions").alias("copies")).collect()
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    expected = plain_targets(sizes)
    assert len(placed) == len(rows)
    for source in sizes:
        own = [r for r in placed if r["source"] == source]
        assert own[0]["source_size"] == sizes[source]
        assert own[0]["target"] == pytest.approx(expected[source])
        assert abs(sum(r["size"] * r["copies"] for r in own) - expected[source]) <= 7
        assert max(r["copies"] for r in own) <= 2


def test_schedule_moves_words_through_the_run(documents):
    docs = documents([(i, "one two", s) for i, s in enumerate("abc" * 300)])
    placed = curriculum_mix.training_positions(docs, word_count(F.col("text")))
    early = {r["source"]: r["early"] for r in placed.select("doc.source", F.explode("positions").alias("p"))
             .groupBy("source").agg(F.avg((F.col("p") < 0.5).cast("int")).alias("early")).collect()}
    # Shares due in the first half: 3.5/6, 1/2 and 1.5/4.
    assert early == pytest.approx({"a": 0.583, "b": 0.5, "c": 0.375}, abs=0.02)


def test_mix_is_repeatable_and_takes_odd_rows(documents):
    docs = documents([(1, None), (1, "a b"), (None, "c", None), (3, ""), (4, "d e f")]).withColumn("size", F.lit("x"))
    mixed = curriculum_mix.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.collect() == curriculum_mix.mix(docs.repartition(3)).collect()
    assert curriculum_mix.mix(docs.limit(0)).count() == 0
    assert {r["target"] for r in curriculum_mix.training_positions(
        documents([(1, None), (2, "")]), word_count(F.col("text"))).collect()} == {0.0}

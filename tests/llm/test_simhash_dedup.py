import random

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from helpers import sf_dir
from pyspark.sql import functions as F

from panelcast.llm import simhash_dedup
from panelcast.llm.components import connected_components


def plain_simhash(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance=2):
    """Smallest reachable position for each fingerprint, by comparing all pairs."""
    root = list(range(len(prints)))
    for _ in prints:
        before = list(root)
        for i, a in enumerate(prints):
            root[i] = min(root[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= distance)
        if root == before:
            return root
    return root


def test_fingerprint_matches_a_bitwise_count():
    for text in ["", None, "One", "one two", "A b\tc\nd  É é", "x " * 50, "Straße zwei drei vier"]:
        assert simhash_dedup.simhash(text) % 2**64 == plain_simhash(text)


def test_hash_is_spark_xxhash64(spark):
    row = spark.range(1).select(F.xxhash64(F.lit("one two three"))).first()
    assert row[0] % 2**64 == xxhash.xxh64_intdigest(b"one two three", 42)


@pytest.mark.parametrize("tree_size", [simhash_dedup.TREE_SIZE, 3])
def test_groups_match_all_pairs_on_clustered_fingerprints(spark, monkeypatch, tree_size):
    monkeypatch.setattr(simhash_dedup, "TREE_SIZE", tree_size)
    rng = random.Random(5)
    prints = set()
    for _ in range(12):
        center = rng.getrandbits(64)
        for _ in range(12):
            prints.add(center ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 4))}))
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    table = spark.createDataFrame([(x,) for x in signed], "fp long")
    roots = {r["node"]: r["root"] for r in
             connected_components(simhash_dedup.fingerprint_links(table)).collect()}
    expected = plain_groups(prints)
    found = [roots.get(x, x) for x in signed]
    assert len(set(found)) == len(set(expected))
    assert len(set(zip(found, expected))) == len(set(expected))


def test_components_of_a_long_path_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    roots = dict(connected_components(spark.createDataFrame(links, "x long, y long")).collect())
    assert {roots[i] for i in range(101, 161)} == {100}
    assert {roots[i] for i in range(200, 260)} == {7}


def test_odd_rows_and_kept_documents(documents):
    text = "a fairly long sentence about rivers and the towns beside them"
    docs = documents([(4, text), (2, text.upper()), (9, None), (8, ""), (8, " \n"), (None, "lone row"),
                      (5, "something else entirely was written here today")])
    docs = docs.withColumn("component_id", F.lit("clashing name"))
    got = {(r["doc_id"], r["component_id"]) for r in simhash_dedup.near_duplicates(docs).collect()}
    assert got == {(4, 2), (2, 2), (9, 8), (8, 8), (None, None), (5, 5)}
    kept = simhash_dedup.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["2", "5", "8", "None"]
    assert simhash_dedup.near_duplicates(docs.limit(0)).count() == 0


def test_corpus_groups_match_all_pairs(spark):
    path = sf_dir("sf0.001")
    table = pq.read_table(f"{path}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    table.sort(key=lambda r: r["doc_id"])
    prints = [plain_simhash(r["text"]) for r in table]
    expected = {(r["doc_id"], f"{p:016x}", table[c]["doc_id"])
                for r, p, c in zip(table, prints, plain_groups(prints))}
    assert {tuple(r) for r in simhash_dedup.document_groups(spark, path).collect()} == expected

"""Near-duplicate documents by SimHash fingerprints searched in BK-trees.

A fingerprint is the bitwise majority over the hashes of all word shingles.  Two
fingerprints within the bit distance share all but that many of the blocks the 64 bits
are cut into, so every choice of shared blocks keys a shard, and any two linked
fingerprints meet in at least one shard.  Each shard is a BK-tree: children hang under
their parent by Hamming distance, and a search follows only the edges within the radius.

Trees are routed to executors by shard key instead of being broadcast: together they
hold every fingerprint and so grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.corpus import lower_words, read
from panelcast.session import cut_lineage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Blocks the 64 bits are cut into for shard keys.  A shard with more fingerprints than
# TREE_SIZE is keyed again by 4-bit blocks; what then varies inside one shard is at most
# 4 * distance bits, which bounds every tree whatever the data.
BLOCKS, FINE_BLOCKS = 5, 16
TREE_SIZE = 2000
_CHUNK = 1 << 16


def simhash(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint; 0 for a text without words."""
    words = lower_words(text)
    if not words:
        return 0
    width = min(width, len(words))
    ones, total = np.zeros(64, np.int64), len(words) - width + 1
    for at in range(0, total, _CHUNK):
        part = words[at:min(at + _CHUNK, total) + width - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.array([xxhash.xxh64_intdigest(g, HASH_SEED) for g in grams], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, width: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, width) for t in texts], dtype="int64")
    return fingerprints(text)


class BKTree:
    """Distinct 64-bit fingerprints, each under its parent by Hamming distance."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self.root is None:
            self.root = (value, {})
            return
        node = self.root
        while True:
            edge = (node[0] ^ value).bit_count()
            if edge == 0:
                return
            if edge not in node[1]:
                node[1][edge] = (value, {})
                return
            node = node[1][edge]

    def within(self, value: int, radius: int) -> Iterator[int]:
        stack = [self.root] if self.root else []
        while stack:
            held, children = stack.pop()
            distance = (held ^ value).bit_count()
            if distance <= radius:
                yield held
            for edge in range(distance - radius, distance + radius + 1):
                if edge in children:
                    stack.append(children[edge])


def shard_links(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    """Links that join each group of the shard to one member, at most one per fingerprint."""
    tree, parent = BKTree(), {}

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for value in fingerprints.view(np.uint64).tolist():
        parent[value] = value
        for near in tree.within(value, radius):
            parent[find(near)] = find(value)
        tree.add(value)
    links = [(x, root) for x in parent if (root := find(x)) != x]
    return np.array(links, np.uint64).reshape(-1, 2).view(np.int64)


def _shard_keys(blocks: int, distance: int) -> Column:
    """Array of (choice, kept bits): one key per choice of ``distance`` blocks left out."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(1 << b for b in range(*edges[i:i + 2])) for i in range(blocks)]
    keys = []
    for n, left_out in enumerate(combinations(range(blocks), distance)):
        mask = (2**64 - 1) ^ sum(masks[i] for i in left_out)
        keys.append(F.struct(F.lit(n).alias("choice"), F.col("fp").bitwiseAND(
            F.lit(mask - 2**64 if mask >= 2**63 else mask)).alias("bits")))
    return F.array(*keys)


def _sharded(fingerprints: DataFrame, blocks: int, distance: int) -> DataFrame:
    """(choice, bits, fp, n) for shards that hold n > 1 fingerprints."""
    keyed = fingerprints.select("fp", F.explode(_shard_keys(blocks, distance)).alias("k")) \
        .select("k.*", "fp")
    sizes = keyed.groupBy("choice", "bits").agg(F.count("*").alias("n")).where("n > 1")
    return keyed.join(sizes, ["choice", "bits"])


def fingerprint_links(fingerprints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) joining the distinct fingerprints ``fp`` that lie within ``distance``.

    The links connect exactly the groups that all pairs within the distance would.
    """
    shards = cut_lineage(_sharded(fingerprints, BLOCKS, distance))
    crowded = shards.where(F.col("n") > TREE_SIZE).select("fp").distinct()
    finer = _sharded(crowded, FINE_BLOCKS, distance)
    trees = (shards.where(F.col("n") <= TREE_SIZE)
             .withColumn("choice", -1 - F.col("choice")).unionByName(finer)
             .groupBy("choice", "bits").agg(F.collect_list("fp").alias("fps")).select("fps"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [shard_links(np.asarray(fps, np.int64), distance) for fps in batch["fps"]]
            yield pd.DataFrame(np.concatenate(links or [np.empty((0, 2), np.int64)]),
                               columns=["a", "b"])

    return trees.mapInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS,
                    distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over links between fingerprints.
    A null, empty or blank text has fingerprint zero and links like any other; repeated
    rows stay and share a component; a null doc_id never names a component unless the
    component has no other id.  Further columns of ``docs`` are ignored.
    """
    prints = cut_lineage(docs.select("doc_id", fingerprint_column(F.col("text"), width).alias("fp")))
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct.select("fp"), distance))
    rooted = (distinct.join(roots, distinct["fp"] == roots["node"], "left")
              .select("fp", "first_id", F.coalesce("root", "fp").alias("root")))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = rooted.join(named, "root").select("fp", "component_id")
    return prints.join(members, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, width: int = SHINGLE_WORDS,
                       distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` without the near duplicates: of each group the smallest doc_id stays.

    Of rows that repeat that doc_id one stays.  Rows with a null doc_id can't be told
    apart by id, so they all stay.
    """
    chosen = (near_duplicates(docs, width, distance).where("doc_id = component_id")
              .select("doc_id").distinct())
    order = Window.partitionBy("doc_id").orderBy(F.xxhash64("row"))
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    first = (rows.join(chosen, "doc_id", "left_semi")
             .withColumn("n", F.row_number().over(order)).where("n = 1"))
    return first.select("row").unionByName(rows.where("doc_id IS NULL").select("row")).select("row.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read(spark, data_dir, "documents"))

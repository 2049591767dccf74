"""Removing passages that occur more than once, by prefix-free parsing.

Every byte covered by a string of LENGTH bytes that also starts elsewhere in the corpus is
removed.  A rolling hash cuts texts into phrases at borders that depend on nearby bytes
alone, so repeated text is cut alike wherever it stands.  Strings ("windows") are sorted
into classes by the phrase border they hold first and by their distance to it, as a suffix
order sorts them by phrase suffix and what follows.  All windows of one class share a long
core.  Then three steps decide, each on what the last left open:

1. a core found once: none of its windows repeats, which settles most text;
2. a whole class found again, alike to its first and last byte: all its windows repeat;
3. other classes with a shared core: their windows are compared one by one.

The suffix order itself is never built.  Equal windows meet by hash, which spreads over
executors and needs no rank across the corpus; repeated text costs a row per phrase instead
of one per byte.  Hashes have 64 bits; step 2 compares two of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.corpus import read
from panelcast.llm.phrases import GRAM, REACH, Hashes, borders
from panelcast.session import new_work_dir

LENGTH = 400
CLASS_WINDOWS = 128
_PIECE = 1 << 20


def _pieces(text: str | None, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Overlapping pieces of a text's bytes that together hold each window once."""
    data = np.frombuffer((text or "").encode("utf-8"), np.uint8)
    for at in range(0, max(len(data) - length + 1, 0), _PIECE):
        yield at, data[at:at + _PIECE + length - 1]


def window_classes(data: np.ndarray, length: int) -> np.ndarray:
    """Rows (core hash, hash of the whole class, first window, windows) of consecutive windows."""
    hashes, starts = Hashes(data), np.arange(len(data) - length + 1)
    cuts = np.append(borders(hashes), np.iinfo(np.int64).max // 2)
    which = np.searchsorted(cuts, starts + REACH)
    distance = cuts[which] - starts - REACH
    alone = distance > length - 2 * REACH - GRAM      # no border inside: a class of its own
    label = np.where(alone, -starts - 1, which * length + distance // CLASS_WINDOWS)
    first = np.flatnonzero(np.append(True, label[1:] != label[:-1]))
    count = np.diff(np.append(first, len(starts)))
    core = cuts[which[first]] - REACH - distance[first] // CLASS_WINDOWS * CLASS_WINDOWS
    core = np.where(alone[first], first, core)
    core_end = np.where(alone[first], first, core - CLASS_WINDOWS + 1) + length
    core_hash, whole = hashes.of(core, core_end), hashes.of(first, first + count - 1 + length)
    return np.column_stack([core_hash.view(np.int64), whole.view(np.int64), first, count])


def _frames(rows: Iterator[tuple[np.ndarray, ...]], names: list[str]) -> Iterator[pd.DataFrame]:
    """Join many small groups of columns into frames of a bounded size."""
    held, size = [], 0
    for columns in rows:
        held.append(columns)
        size += len(columns[0])
        if size > _PIECE // 8:
            yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*held)))))
            held, size = [], 0
    if held:
        yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*held)))))


def _classes(texts: DataFrame, length: int) -> DataFrame:
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                for at, data in _pieces(text, length):
                    core, whole, first, count = window_classes(data, length).T
                    yield core, whole, first + at, count, np.full(len(core), key)

    return texts.mapInPandas(lambda batches: _frames(parse(batches), ["core", "whole", "first", "n", "key"]),
                             "core long, whole long, first int, n int, key long")


def _windows(open_classes: DataFrame, length: int) -> DataFrame:
    """(hash, key, first, known) of every window of the classes listed beside each text."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for key, text, *classes in zip(*[batch[c] for c in ("key", "text", "first", "n", "known")]):
                data = np.frombuffer(text.encode("utf-8"), np.uint8)
                for first, count, known in zip(*classes):
                    stretch, at = Hashes(data[first:first + count - 1 + length]), np.arange(count)
                    yield (stretch.of(at, at + length).view(np.int64), np.full(count, key), at + first,
                           np.full(count, known))

    columns = open_classes.select("key", "text", "classes.first", "classes.n", "classes.known")
    return columns.mapInPandas(lambda batches: _frames(cut(batches), ["hash", "key", "first", "known"]),
                                    "hash long, key long, first int, known boolean")


def repeated_windows(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(key, spans): runs of window starts whose windows also start elsewhere in ``texts``.

    ``texts`` has (key, text).  Rows with the same key must have the same text; each counts
    as a place of its own.
    """
    folder = new_work_dir(texts.sparkSession, "repeated-passages")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return df.sparkSession.read.parquet(f"{folder}/{name}")

    classes = _classes(texts, length)
    shared = (classes.groupBy("core").agg(F.count("*").alias("places"), (F.min("whole") != F.max("whole")).alias("mixed"))
              .where("places > 1").select("core", "mixed"))
    rows = written(classes.join(shared, "core"), "classes")
    groups = rows.groupBy("core", "whole", "mixed").agg(
        F.count("*").alias("places"), F.min(F.struct("key", "first", "n")).alias("one"))
    groups = written(groups.where("places > 1 OR mixed"), "groups")
    whole = rows.join(groups.where("places > 1").select("core", "whole"), ["core", "whole"], "left_semi")

    # One text stands for all that hold the same class.  Where its row is repeated, so are all
    # of its classes, which are then known to repeat: counting them twice changes nothing.
    unsettled = (groups.where("mixed").select("one.*", (F.col("places") > 1).alias("known"))
                 .groupBy("key").agg(F.collect_list(F.struct("first", "n", "known")).alias("classes")))
    windows = written(_windows(texts.join(unsettled, "key"), length), "windows")
    again = (windows.groupBy("hash").agg((F.count("*") + F.max(F.col("known").cast("int"))).alias("places"))
             .where("places > 1").select("hash"))
    single = windows.where("NOT known").join(again, "hash", "left_semi").select("key", "first", F.lit(1).alias("n"))
    return (whole.select("key", "first", "n").unionByName(single)
            .groupBy("key").agg(F.collect_set(F.struct("first", "n")).alias("spans")))


def kept_bytes(data: np.ndarray, first: np.ndarray | None, count: np.ndarray | None, length: int) -> tuple[bytes, int]:
    """What stays of a text's bytes without ``count`` windows from each ``first``, and the number of runs removed."""
    if first is None or not len(first):
        return data.tobytes(), 0
    edges = np.zeros(len(data) + 1, np.int32)
    np.add.at(edges, first, 1)
    np.add.at(edges, first + count - 1 + length, -1)
    gone = np.cumsum(edges[:-1]) > 0
    return data[~gone].tobytes(), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())


def _text_key() -> Column:
    return F.xxhash64("doc_id", "text")


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs`` (doc_id, text).

    ``kept`` is what stays, as UTF-8 bytes; a cut can fall inside a character.  Windows never
    cross documents.  A null text is empty; rows repeated as a whole are places of their own,
    so their text goes from both.  Further columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", _text_key())
    spans = repeated_windows(texts.select("key", "text"), length)

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, first: pd.Series, count: pd.Series) -> pd.DataFrame:
        out = []
        for text, *spans in zip(texts, first, count):
            data = np.frombuffer(text.encode("utf-8"), np.uint8)
            kept, runs = kept_bytes(data, *spans, length)
            out.append((len(data), len(data) - len(kept), runs, kept))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    # Arrays of numbers take a few bytes a span in Python; an array of structs takes an object for each.
    cuts = cut("text", "spans.first", "spans.n").alias("c")
    return texts.join(spans, "key", "left").select("doc_id", cuts).select("doc_id", "c.*")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its repeated passages, as counts and a digest."""
    return remove_repeats(read(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

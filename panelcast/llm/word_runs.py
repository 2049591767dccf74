"""Periodic runs of words: stretches that repeat the same few words many times over.

A run of period q and the least length meets a grid of positions that is about 3q apart, so
comparing grid positions with the words q further on finds candidates for every run in
n log n comparisons.  How far a candidate reaches to each side is then answered exactly by
the grammar of the texts (see ``grammar``).  Documents of a batch are searched together.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.grammar import Grammar

MIN_WORDS = 6
MIN_PERIODS = 4
_BATCH_WORDS = 1 << 19
_CANDIDATES = 1 << 20
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
_FOUND = pa.struct([("runs", _RUNS), ("collapsed", pa.string())])
FOUND_TYPE = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def least_length(period: int) -> int:
    """Words that a run of this period has at least."""
    return max(MIN_WORDS, MIN_PERIODS * period)


def _candidates(words: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions that equal the word one period further on, and their periods, in bounded lots.

    ``words`` holds documents of falling ``sizes``, so those long enough for a period come first.
    """
    ends = np.cumsum(sizes + 1)
    places, periods, held = [], [], 0
    for period in range(1, int(sizes[0]) // MIN_PERIODS + 1):
        least = least_length(period)
        n_long = np.searchsorted(-sizes, -least, side="right")
        if not n_long:
            break
        end, step = ends[n_long - 1] + 1, least - period
        here = np.flatnonzero(words[:end - period:step] == words[period:end:step]) * step
        here = here[(words[here - 1] == words[here - 1 + period])
                    | (words[here + 1] == words[np.minimum(here + 1 + period, len(words) - 1)])]
        if len(here):
            places.append(here)
            periods.append(np.full(len(here), period))
            held += len(here)
        if held > _CANDIDATES:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, held = [], [], 0
    if held:
        yield np.concatenate(places), np.concatenate(periods)


def _distinct(runs: np.ndarray) -> np.ndarray:
    """Rows (start, end, period), each stretch once with its smallest period."""
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])] if len(runs) else runs


def find_runs(documents: list[list[bytes]]) -> list[np.ndarray]:
    """For each list of words its runs as rows (start, end, period), by start and period."""
    order = sorted(range(len(documents)), key=lambda i: -len(documents[i]))
    sizes = np.array([len(documents[i]) for i in order])
    none = np.empty((0, 3), np.int64)
    if not len(sizes) or sizes[0] < MIN_WORDS:
        return [none] * len(documents)
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    # A number of its own stands before each document and after the last.
    borders = np.concatenate([[0], np.cumsum(sizes + 1)])
    words = np.empty(borders[-1] + 1, np.int32)
    inner = np.ones(len(words), bool)
    inner[borders] = False
    words[inner] = np.fromiter((numbers[w] for i in order for w in documents[i]), np.int32, sizes.sum())
    words[borders] = len(numbers) + np.arange(len(borders))

    grammar, runs = None, none
    for places, periods in _candidates(words, sizes):
        grammar = grammar or Grammar(words)
        starts = places - grammar.extend(places, places + periods, back=True)
        ends = places + periods + grammar.extend(places, places + periods)
        long = ends - starts >= np.maximum(MIN_WORDS, MIN_PERIODS * periods)
        runs = _distinct(np.concatenate([runs, np.stack([starts, ends, periods], axis=1)[long]]))
    owners = np.searchsorted(borders, runs[:, 0], side="right") - 1
    runs[:, :2] -= borders[owners, None] + 1
    found = [none] * len(documents)
    cuts = np.searchsorted(owners, np.arange(len(order) + 1))
    for k in np.unique(owners):
        own = runs[cuts[k]:cuts[k + 1]]
        found[order[k]] = own[np.lexsort((own[:, 2], own[:, 0]))]
    return found


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """Words joined by spaces, of each run only the first period."""
    if len(runs):
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
        np.add.at(depth, runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
    return b" ".join(words)


def _lots(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """Words of the texts, in lots of about _BATCH_WORDS words."""
    lot, held = [], 0
    for text in texts:
        words = (text.as_py() or "").encode("utf-8").split()
        lot.append(words)
        held += len(words)
        if held > _BATCH_WORDS:
            yield lot
            lot, held = [], 0
    yield lot


def runs_in(text: Column) -> Column:
    """Struct of the runs in ``text`` and the text with each run cut to its first period.

    Positions count words from 0.  A null or blank text has no runs and collapses to ''.
    """
    @F.arrow_udf(FOUND_TYPE)
    def found(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        for lot in _lots(texts):
            for words, own in zip(lot, find_runs(lot)):
                runs.append(own)
                collapsed.append(collapse(words, own).decode("utf-8"))
        rows = np.concatenate(runs) if runs else np.empty((0, 3), np.int64)
        fields = [pa.array(c) for c in (rows[:, 0], rows[:, 1] - rows[:, 0], rows[:, 2])]
        flat = pa.StructArray.from_arrays(fields, fields=list(_RUNS.value_type))
        offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, flat), pa.array(collapsed, pa.string())],
                                          fields=list(_FOUND))
    return found(text)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the rest.

    Of equally long runs the first counts, then the one of smaller period; without runs its
    columns are null.  Repeated rows and null ids are kept.
    """
    runs, longest = F.col("found.runs"), F.col("longest")
    listed = F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    ranked = F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"),
                                                  (-r["period"]).alias("period")))
    return docs.select("doc_id", runs_in(F.col("text")).alias("found")).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), F.array_max(ranked).alias("longest"),
        F.sha2(F.array_join(F.transform(listed, lambda r: F.concat(r, F.lit("\n"))), "").cast("binary"), 256)
        .alias("runs_sha256"),
        F.sha2(F.col("found.collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", (-longest["start"]).alias("start"), longest["length"].alias("length"),
             (-longest["period"]).alias("period"),
             F.floor(1000 * longest["length"] / -longest["period"]).alias("exponent_milli"),
             "runs_sha256", "collapsed_sha256")

"""Language-model scores from Brown-style word classes.

Words are counted over all training documents.  The most frequent ones are dealt into
classes by exchange clustering: each word in turn moves to the class that makes the class
bigrams most likely, until few words move.  Every other word then joins the class that suits
the classes beside it best.  Unseen words and the end of a text have classes of their own.
A text's probability is the product of smoothed class transitions and of each word's
probability within its class.

Frequent words' counts and classes travel to the executors as one table of bounded size.
Rarer words meet theirs in a join, so the vocabulary may grow without limit.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.corpus import id_bucket, lower_words, read
from panelcast.session import cut_lineage

FOLDS, HELD_OUT_FOLD = 7, 2
# Bounds of what is broadcast and what the clustering holds.
FREQUENT_WORDS = 200_000
CLUSTERED_WORDS = 1000
CLASSES = 32
PASSES = 8
# Weight, in transitions, of the overall class shares when a class's own counts are few.
SMOOTHING = 20.0
_COUNTER_WORDS = 500_000
# Class numbers: in the core model OTHER holds all words outside the core, later unseen ones.
OTHER, END, ALL_CLASSES = CLASSES, CLASSES + 1, CLASSES + 2
_GAP = 255   # in a path, a word whose class is still to be looked up


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over the column ``text``, combined inside each task before the shuffle."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(lower_words(text))
                if len(counts) > _COUNTER_WORDS:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts = Counter()
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    return texts.select("text").mapInPandas(partial, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequency_cut(counts: DataFrame, limit: int) -> int:
    """Lowest count such that at most ``limit`` words of ``counts`` (word, n) reach it.

    Counts are grouped eight to a doubling, so the result has a few hundred rows at any size.
    """
    level = F.floor(F.log2(F.col("n")) * 8)
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words"), F.min("n").alias("lowest"))
    cut, taken = 2**62, 0
    for row in sorted(levels.collect(), key=lambda r: -r["level"]):
        taken += row["words"]
        if taken > limit:
            break
        cut = row["lowest"]
    return cut


def _neighbours(rows: DataFrame, size: int, ids_of: Callable[[object], np.ndarray]) -> np.ndarray:
    """``size`` x ``size`` counts of neighbouring ids, where ``ids_of`` maps the only column."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(size * size, np.int64)
        for batch in batches:
            for value in batch.iloc[:, 0]:
                ids = ids_of(value)
                np.add.at(counts, ids[:-1] * size + ids[1:], 1)
        pairs = np.flatnonzero(counts)
        yield pd.DataFrame({"pair": pairs, "n": counts[pairs]})

    pairs = rows.mapInPandas(partial, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(size * size)
    table[pairs["pair"].to_numpy()] = pairs["n"].to_numpy()
    return table.reshape(size, size)


def word_bigrams(texts: DataFrame, rank: dict[bytes, int]) -> np.ndarray:
    """Counts of neighbouring words among the ranked ones.

    The row and column after theirs stand for every other word, the last for the end of a
    text, which also comes before its first word.
    """
    ranked, words = texts.sparkSession.sparkContext.broadcast(rank), len(rank)

    def ids(text: str | None) -> np.ndarray:
        return np.array([words + 1, *map(ranked.value.get, lower_words(text), repeat(words)), words + 1])

    return _neighbours(texts.select("text"), words + 2, ids)


def _x_log_x(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def exchange_classes(bigrams: np.ndarray, classes: int = CLASSES, passes: int = PASSES) -> np.ndarray:
    """Class of every row of ``bigrams``; the last two rows keep classes of their own."""
    words, total = len(bigrams) - 2, classes + 2
    member = np.append(np.arange(words) % classes, [classes, classes + 1])
    to_class = bigrams @ np.eye(total)[member]
    from_class = bigrams.T @ np.eye(total)[member]
    table = np.eye(total)[member].T @ to_class
    own = np.arange(classes)
    for _ in range(passes):
        moved = 0
        for word in range(words):
            old, itself = member[word], bigrams[word, word]
            after, before = to_class[word].copy(), from_class[word].copy()
            after[old] -= itself
            before[old] -= itself
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= itself
            # What each class's row, column and sums gain in log-likelihood by taking the word.
            rows, columns = table[:classes], table[:, :classes].T
            gain = (_x_log_x(rows + after) - _x_log_x(rows) + _x_log_x(columns + before) - _x_log_x(columns))
            corner = table[own, own]
            gain = gain.sum(axis=1) - gain[own, own] + _x_log_x(
                corner + after[:classes] + before[:classes] + itself) - _x_log_x(corner)
            for sums, added in ((rows.sum(axis=1), after.sum() + itself), (columns.sum(axis=1), before.sum() + itself)):
                gain -= _x_log_x(sums + added) - _x_log_x(sums)
            new = int(gain.argmax())
            table[new] += after
            table[:, new] += before
            table[new, new] += itself
            if new != old:
                moved += 1
                member[word] = new
                for counts, near in ((to_class, bigrams[:, word]), (from_class, bigrams[word])):
                    counts[:, old] -= near
                    counts[:, new] += near
        if moved <= words // 200:
            break
    return member


def transition_logs(table: np.ndarray) -> np.ndarray:
    """log10 probability of each class after each class, smoothed by the overall shares."""
    share = (table.sum(axis=0) + 1) / (table.sum() + len(table))
    return np.log10((table + SMOOTHING * share) / (table.sum(axis=1, keepdims=True) + SMOOTHING))


def class_other_words(texts: DataFrame, core: dict[bytes, int], table: np.ndarray) -> DataFrame:
    """(word, n, class) of every word of ``texts`` outside ``core``, which maps words to classes.

    ``table`` has the class bigrams of the core model.  A word gets the class that makes its
    neighbours' classes most likely, over all places where it stands.
    """
    spark = texts.sparkSession
    known = spark.sparkContext.broadcast(core)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> pd.DataFrame:
            words, beside = zip(*counts, strict=True) if counts else ((), ())
            return pd.DataFrame({"word": words, "beside": np.array(beside, np.int32), "n": list(counts.values())})

        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                said = lower_words(text)
                path = np.array([END, *map(known.value.get, said, repeat(OTHER)), END])
                at = np.flatnonzero(path[1:-1] == OTHER)
                beside = path[at] * ALL_CLASSES + path[at + 2]
                counts.update(zip(map(said.__getitem__, at.tolist()), beside.tolist(), strict=True))
                if len(counts) > _COUNTER_WORDS:
                    yield rows()
                    counts = Counter()
        yield rows()

    # Whole millionths: their sums do not depend on the order of the rows.
    steps = transition_logs(table)
    before = steps[:, :CLASSES] - np.log10(table.sum(axis=0)[:CLASSES] + 1)
    gains = np.rint(1e6 * (before[:, None] + steps[:CLASSES].T)).astype(np.int64).reshape(-1, CLASSES)
    names = [f"gain{c}" for c in range(CLASSES)]
    gains = spark.createDataFrame(pd.DataFrame(gains, columns=names).assign(beside=np.arange(len(gains), dtype=np.int32)))
    sums = (texts.select("text").mapInPandas(partial, "word binary, beside int, n long").repartition("word")
            .join(F.broadcast(gains), "beside").groupBy("word")
            .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("n") * F.col(c)) for c in names]).alias("gains")))
    best = F.array_position("gains", F.array_max("gains")) - 1
    return sums.select("word", "n", best.cast("int").alias("class"))


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Scores of every row of ``docs`` (doc_id, text) under a model of the rows where ``training``.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score.  Words are
    case-folded in A-Z; each text ends with one end token, so a null or empty text is that
    token alone.  Repeated rows count and are scored each time.  Further columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.where(training).select("text")
    counts = cut_lineage(count_words(texts))
    ends = texts.count()
    words, vocabulary = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = words + ends, vocabulary + (ends > 0)
    # At most FREQUENT_WORDS words reach this count; rarer ones never leave the executors.
    is_frequent = F.col("n") >= frequency_cut(counts, FREQUENT_WORDS)
    top = counts.where(is_frequent).orderBy(F.desc("n"), "word").limit(CLUSTERED_WORDS).toArrow()
    core = top["word"].to_pylist()

    bigrams = word_bigrams(texts, {w: i for i, w in enumerate(core)})
    member = exchange_classes(bigrams)
    deal = np.eye(ALL_CLASSES)[member]
    others = cut_lineage(class_other_words(texts, dict(zip(core, member.tolist())), deal.T @ bigrams @ deal))
    more = others.where(is_frequent).toArrow()
    # Frequent words by number; the place after theirs is for all others.
    rank = {w: i for i, w in enumerate(core + more["word"].to_pylist())}
    known_log = np.log10(np.concatenate([top["n"].to_numpy(), more["n"].to_numpy(), [0]]) + 1)
    own_class = np.concatenate([member[:len(core)], more["class"].to_numpy(), [_GAP]]).astype(np.uint8)
    frequent = spark.sparkContext.broadcast((rank, own_class, known_log))

    @F.pandas_udf("n_words long, log double, path binary, rare array<binary>")
    def looked_up(texts: pd.Series) -> pd.DataFrame:
        rank, own_class, known_log = frequent.value
        out = []
        for text in texts:
            said = lower_words(text)
            ids = np.array(list(map(rank.get, said, repeat(len(rank)))), np.int64)
            rare = [said[i] for i in np.flatnonzero(ids == len(rank))]
            out.append((len(said), known_log[ids].sum(), own_class[ids].tobytes(), rare))
        return pd.DataFrame(out, columns=["n_words", "log", "path", "rare"])

    @F.pandas_udf("binary")
    def completed(paths: pd.Series, found: pd.Series) -> pd.Series:
        def fill(path: bytes, found: np.ndarray | None) -> bytes:
            ids = np.frombuffer(path, np.uint8).copy()
            gaps = np.flatnonzero(ids == _GAP)
            ids[gaps] = OTHER
            if found is not None:
                ids[gaps[found // ALL_CLASSES]] = found % ALL_CLASSES
            return ids.tobytes()
        return pd.Series(list(map(fill, paths, found)), dtype=object)

    # The row number must not change when a task is repeated, so it is fixed on disk.
    first = cut_lineage(docs.select("doc_id", training.alias("training"), F.monotonically_increasing_id().alias("row"),
                                    looked_up("text").alias("s")).select("doc_id", "training", "row", "s.*"))
    rare = first.select("row", F.posexplode("rare").alias("at", "word"))
    tail = (rare.join(others, "word").groupBy("row")
            .agg(F.sum(F.log10(F.col("n") + 1)).alias("more"),
                 F.collect_list(F.col("at").cast("long") * ALL_CLASSES + F.col("class")).alias("found")))
    paths = cut_lineage(first.join(tail, "row", "left").select(
        "doc_id", "training", "n_words", (F.col("log") + F.coalesce("more", F.lit(0.0))).alias("log"),
        completed("path", "found").alias("path")))

    def with_ends(path: bytes) -> np.ndarray:
        return np.concatenate([[END], np.frombuffer(path, np.uint8), [END]]).astype(np.int64)

    table = _neighbours(paths.where("training").select("path"), ALL_CLASSES, with_ends)
    in_class = np.bincount(member[:len(core)], minlength=ALL_CLASSES) + table.sum(axis=0)
    for row in others.groupBy("class").count().collect():   # one row per class
        in_class[row["class"]] += row["count"]
    in_class[[OTHER, END]] = 1
    # An unseen word is as likely after any class as it is by the plain counts.
    unseen = 1 / (total + kinds + 2)
    steps = transition_logs(table) + np.log10(1 - unseen) - np.log10(np.maximum(in_class, 1))
    steps[:, OTHER] = np.log10(unseen)
    base_end, base_total = np.log10(ends + 1), np.log10(total + kinds + 1)

    @F.pandas_udf("n_unseen long, steps double")
    def walked(paths: pd.Series) -> pd.DataFrame:
        ids = list(map(with_ends, paths))
        return pd.DataFrame({"n_unseen": [int((i == OTHER).sum()) for i in ids],
                             "steps": [steps[i[:-1], i[1:]].sum() for i in ids]})

    n_tokens = F.col("n_words") + 1
    return paths.withColumn("s", walked("path")).select(
        "doc_id", n_tokens.alias("n_tokens"), (F.col("n_words") - F.col("s.n_unseen") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log") + float(base_end) - n_tokens * float(base_total)).alias("base_score"),
        (F.col("log") + F.col("s.steps")).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability and perplexity of every document, learned outside the held-out fold."""
    held_out = F.coalesce(id_bucket(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD, F.lit(False))
    scores = score_documents(read(spark, data_dir, "documents").select("doc_id", "text"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))

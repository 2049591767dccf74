"""Quality rules: a learned decision list over plain text statistics.

Sequential covering learns rules that pick out bad documents.  On one part of the labelled
sample a rule grows, one threshold at a time, by the condition that gains most; on the
other part its last conditions are pruned while that makes it more precise.  Documents a
rule covers are set aside and the next rule is learned from the rest.  The finished list
is a chain of Spark conditional expressions that a person can read and edit.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.corpus import read

# Labelled documents the rules may be learned from: the bound on what reaches the driver.
TRAINING_DOCUMENTS = 20000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_CONDITIONS = 4
MAX_RULES = 12
MIN_PRECISION = 0.9
SYMBOLS = "#*$%&|<>"

COUNTS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "n_capitals long, n_marks long")
# What a rule may test, as SQL: shares that do not depend on a text's length.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "capitals_per_letter": "n_capitals / greatest(word_chars, 1)",
    "letters_per_word": "word_chars / greatest(n_words, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, table: pd.DataFrame) -> np.ndarray:
        values = table[self.feature].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice, the first one included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts, covered = Counter(windows), bytearray(len(words))
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered[at:at + 3] = b"\1\1\1"
    return sum(covered)


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts named in COUNTS; all zero for a null or empty text."""
    text = text or ""
    data = text.encode("utf-8")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    capitals = len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return (len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), capitals, text.count("!") + text.count("?"))


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, counts and features) of every row of ``docs`` (doc_id, text)."""
    names = [part.split()[0] for part in COUNTS.split(", ")]

    @F.pandas_udf(COUNTS)
    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(t) for t in texts], columns=names, dtype="int64")

    counts = docs.select("doc_id", counted("text").alias("counts")).select("doc_id", "counts.*")
    return counts.withColumns({name: F.expr(sql) for name, sql in FEATURES.items()})


def base_failed() -> Column:
    """Too short, or more than half of its words repeat."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _precision(covered: np.ndarray, bad: np.ndarray) -> float:
    """Share of bad rows among the covered ones, less sure the fewer there are."""
    return bad[covered].sum() / (covered.sum() + 0.3)


def _grow(table: pd.DataFrame, bad: np.ndarray) -> Rule:
    """Add the threshold with the highest information gain until only bad rows are covered."""
    rule, covered = (), np.ones(len(table), bool)
    while len(rule) < MAX_CONDITIONS and bad[covered].any() and not bad[covered].all():
        best, before = (1e-9, None), np.log2(bad[covered].mean())
        rows, wrong = table[covered], bad[covered]
        for feature in FEATURES:
            order = np.argsort(rows[feature].to_numpy(), kind="stable")
            values, hits = rows[feature].to_numpy()[order], np.cumsum(wrong[order])
            cuts = np.flatnonzero(values[1:] > values[:-1])
            for above in (False, True):
                n = len(values) - cuts - 1 if above else cuts + 1
                p = hits[-1] - hits[cuts] if above else hits[cuts]
                gain = p * (np.log2(np.maximum(p, 1e-9) / n) - before)
                if len(cuts) and gain.max() > best[0]:
                    cut = cuts[gain.argmax()]
                    best = gain.max(), Condition(feature, above, float((values[cut] + values[cut + 1]) / 2))
        if best[1] is None:
            break
        rule, covered = (*rule, best[1]), covered & best[1].holds(table)
    return rule


def covers(rule: Rule, table: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([c.holds(table) for c in rule]) if rule else np.ones(len(table), bool)


def learn_rules(table: pd.DataFrame, bad: np.ndarray) -> list[Rule]:
    """Rules for bad rows of ``table`` (the columns FEATURES), most useful first.

    Rows alternate between growing and pruning.  Learning ends when the next rule would not
    be precise enough on the pruning rows; without bad or good rows there are no rules.
    """
    grows, rules = np.arange(len(table)) % 3 < 2, []
    while len(rules) < MAX_RULES and bad[grows].any() and not bad.all():
        rule = _grow(table[grows], bad[grows])
        held, held_bad = table[~grows], bad[~grows]
        rule = max((rule[:n] for n in range(len(rule), 0, -1)), default=(),
                   key=lambda r: _precision(covers(r, held), held_bad))
        if not rule or _precision(covers(rule, held), held_bad) < MIN_PRECISION:
            break
        rules.append(rule)
        rest = ~covers(rule, table)
        table, bad, grows = table[rest], bad[rest], grows[rest]
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The ordered list as one conditional: false at the first rule that holds, else true."""
    if not rules:
        return F.lit(True)
    chain = F
    for rule in rules:
        condition = rule[0].column()
        for further in rule[1:]:
            condition = condition & further.column()
        chain = chain.when(condition, False)
    return chain.otherwise(True)


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> list[Rule]:
    """Rules from at most ``limit`` labelled documents, chosen by a hash of their id.

    Documents that fail the base rule are left out, so the list learns what it misses.
    Null ids and labels are left out; of repeated labels the largest counts.
    """
    known = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id")
             .agg(F.max("quality").alias("good")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    sample = with_statistics(docs.join(F.broadcast(known), "doc_id", "left_semi")).where(~base_failed())
    rows = (sample.join(F.broadcast(known), "doc_id").select("good", *FEATURES)
            .orderBy(F.xxhash64("doc_id"), *FEATURES).limit(2 * limit).toPandas())
    return learn_rules(rows[list(FEATURES)], (rows["good"] == 0).to_numpy())


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """(doc_id, counts, features, base_failed, kept) for every row, repeated and null ones too."""
    return (with_statistics(docs).withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & verdict(rules)))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = read(spark, data_dir, "documents")
    return judge(docs, train(docs, read(spark, data_dir, "labels"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")

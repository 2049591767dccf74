import random
import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from panelcast.llm import decision_list as dl

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = (text or "").split("\n")
    again = sum(bool(WORD.search(line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(repeated)


def test_counts_match_plain_search():
    rng = random.Random(8)
    parts = ["a", "b", "é", "日本", " ", " ", "\n", "\t", "#", "|", " ", "a b a b", "\r"]
    texts = [None, "", " \n \n", *("".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(400))]
    for text in texts:
        assert dl.text_counts(text)[:5] == plain_counts(text), text


def test_rules_recover_planted_thresholds(spark):
    rng = np.random.default_rng(1)
    table = pd.DataFrame(rng.random((3000, len(dl.FEATURES))), columns=list(dl.FEATURES))
    bad = ((table["symbols_per_word"] > 0.8) | (
        (table["capitals_per_letter"] > 0.7) & (table["marks_per_word"] > 0.6))).to_numpy()
    rules = dl.learn_rules(table, bad)
    kept = spark.createDataFrame(table).select(dl.verdict(rules).alias("kept")).toPandas()["kept"]
    assert (kept.to_numpy() != bad).mean() > 0.98
    assert dl.learn_rules(table, np.zeros(3000, bool)) == []


def test_odd_rows(spark, documents):
    docs = documents([(1, None), (1, ""), (None, "w " * 60), (2, " ".join(map(str, range(60))))]) \
        .withColumn("kept", F.lit("clashing name"))
    rows = dl.judge(docs, dl.train(docs, spark.createDataFrame([(2, None)], "doc_id long, quality int"))).collect()
    assert [(r["n_words"], r["base_failed"], r["kept"]) for r in rows] == [
        (0, True, False), (0, True, False), (60, True, False), (60, False, True)]
    assert dl.judge(docs.limit(0), []).count() == 0

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from panelcast.llm import word_runs
from panelcast.llm.grammar import Grammar


def plain_runs(words):
    """Maximal stretches of each period, by comparing every word with the one a period on."""
    stretches = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(6, 4 * period):
                stretches.setdefault((at, end + period), period)
            at = end + 1
    return sorted((start, end - start, period) for (start, end), period in stretches.items())


def random_words(rng):
    words = []
    while rng.random() < 0.8:
        part = rng.choices("abc"[:rng.randint(1, 3)], k=rng.randint(1, 9))
        words += part * rng.choice([1, 1, 2, 4, 5, 11]) + part[:rng.randint(0, 3)]
    return [w.encode() for w in words]


def test_extensions_match_plain_comparison():
    rng = np.random.default_rng(2)
    for size, letters in ((2, 1), (50, 1), (300, 2), (400, 5)):
        inner = rng.integers(0, letters, size)
        inner[size // 2:] = inner[:size - size // 2] if size % 3 else inner[size // 2:]
        symbols = np.concatenate([[letters], inner, [letters + 1]])
        a, b = rng.integers(1, size + 1, (2, 2000))
        a, b = a[a != b], b[a != b]
        grammar = Grammar(symbols)
        ahead, behind = grammar.extend(a, b), grammar.extend(a, b, back=True)
        for x, y, n, m in zip(a, b, ahead, behind):
            assert (symbols[x:x + n] == symbols[y:y + n]).all() and symbols[x + n] != symbols[y + n]
            assert (symbols[x - m:x] == symbols[y - m:y]).all() and symbols[x - m - 1] != symbols[y - m - 1]


def test_runs_match_plain_search(monkeypatch):
    rng = random.Random(9)
    documents = [random_words(rng) for _ in range(800)] + [[], [b"a"] * 5, [b"a"] * 6, [b"a"] * 700, [b"a", b"b"] * 300]
    expected = [plain_runs(d) for d in documents]
    for held in (word_runs._CANDIDATES, 100):
        monkeypatch.setattr(word_runs, "_CANDIDATES", held)
        found = word_runs.find_runs(documents)
        assert [[(s, e - s, p) for s, e, p in own.tolist()] for own in found] == expected


def test_digests_and_odd_rows(documents, monkeypatch):
    rng = random.Random(10)
    texts = [None, "", " \n ", "é " * 6, "x y\t" * 9, *(b"\n".join(random_words(rng)).decode() for _ in range(200))]
    docs = documents([*enumerate(texts), (1, ""), (None, "x")]).withColumn("found", F.lit(1))
    rows = [r for r in word_runs.run_digests(docs).collect() if r["doc_id"] is not None]
    assert len(rows) == len(texts) + 1
    for row in rows:
        words = (texts[row["doc_id"]] or "").split()
        runs = plain_runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert tuple(row)[1:] == (len(runs), start, length, period, 1000 * length // period if runs else None,
                                  hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest())
    assert word_runs.run_digests(docs.limit(0)).count() == 0

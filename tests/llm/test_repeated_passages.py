import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import phrases, repeated_passages


def plain_removal(texts, length):
    """(bytes, removed, runs, kept) per text, by counting every window."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        runs = sum(g and not before for g, before in zip(gone, b"\0" + bytes(gone)))
        out.append((len(d), len(d) - len(kept), runs, kept))
    return out


def test_borders_match_their_rule():
    data = np.random.default_rng(0).integers(97, 101, 4000).astype(np.uint8)
    hashes, reach = phrases.Hashes(data), phrases.REACH
    grams = hashes.of(np.arange(len(data) - phrases.GRAM), np.arange(len(data) - phrases.GRAM) + phrases.GRAM)
    expected = [t for t in range(reach, len(grams) - reach) if grams[t] == grams[t - reach:t + reach + 1].min()]
    assert phrases.borders(hashes).tolist() == expected


@pytest.mark.parametrize("piece", [1 << 20, 700])
def test_removal_matches_counting_every_window(documents, monkeypatch, piece):
    monkeypatch.setattr(repeated_passages, "_PIECE", piece)
    rng = random.Random(piece)

    def prose(size):
        return "".join(rng.choice("etaoin shrdlu é\n") for _ in range(size))

    shared = [prose(n) for n in (399, 400, 401, 520, 900)]
    texts = [None, "", "short", "a" * 1500, "ab" * 600 + "c", prose(3000)]
    texts += [prose(rng.randint(0, 300)) + rng.choice(shared) + prose(rng.randint(0, 300)) for _ in range(30)]
    texts += [texts[7], texts[8][:600], texts[9] + "x", shared[4] * 2, shared[3] + "a" * 450]
    docs = documents([*enumerate(texts), (7, texts[7])]).withColumn("key", F.lit("clashing name"))
    found = sorted(tuple(r) for r in repeated_passages.remove_repeats(docs).collect())
    expected = plain_removal([*texts, texts[7]], 400)
    assert found == sorted((i, *e) for i, e in zip([*range(len(texts)), 7], expected))


def test_empty_table(documents):
    assert repeated_passages.remove_repeats(documents([(1, "x")]).limit(0)).count() == 0


def test_spans_are_cut_from_plain_number_arrays():
    cut = repeated_passages.kept_bytes
    data = np.frombuffer(b"abcdefghij", np.uint8)
    assert cut(data, np.array([0, 5, 5]), np.array([2, 1, 1]), 3) == (b"eij", 2)
    assert cut(data, None, None, 3) == cut(data, np.array([], int), np.array([], int), 3) == (b"abcdefghij", 0)

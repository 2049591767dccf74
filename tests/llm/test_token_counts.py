import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm import token_counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
PARTS = ["a", "the ", "Ing", "é", "É", "İ", "J̌", "ΟΔΟΣ ", "ß", "日本", "==", "'s", "'T", "' s", "12", "²", "\t", "\n\n",
         " ", " ", "\x1c", "\x85", "<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>x", "\U0001F600", "_", "�", "ǅ"]


def library_counts(texts):
    library = Tokenizer.from_file(PATH)
    return [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]


@pytest.mark.parametrize("broadcast", [token_counts.BROADCAST_PIECES, 3])
def test_counts_match_the_tokenizers_library(documents, monkeypatch, broadcast):
    monkeypatch.setattr(token_counts, "BROADCAST_PIECES", broadcast)
    rng = random.Random(8)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 30))) for _ in range(1500)]
    texts += [None, "", "a" * 50_000, "the cat " * 20_000, "the cat " * 20_000]
    rows = token_counts.count_tokens(documents(list(enumerate(texts))), PATH).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in rows} == dict(enumerate(library_counts(texts)))
    assert {r["doc_id"]: r["n_bytes"] for r in rows} == {i: len((t or "").encode()) for i, t in enumerate(texts)}


def test_repeated_rows_null_ids_and_empty_tables(documents):
    docs = documents([(1, "two words"), (1, "two words"), (None, "one"), (2, None)]).withColumn("piece", F.lit("x"))
    rows = token_counts.count_tokens(docs, PATH).collect()
    assert sorted((str(r["doc_id"]), r["n_tokens"]) for r in rows) == [("1", 2), ("1", 2), ("2", 0), ("None", 1)]
    assert token_counts.count_tokens(docs.limit(0), PATH).count() == 0

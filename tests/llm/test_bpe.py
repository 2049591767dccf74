import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
PARTS = ["a", "b", "aa", "the", " ", "  ", "\n", "ing", "é", "ß", "日", "=", "==", "--", " t", "he", "0", "00",
         "<|endoftext|>", "'s", "'", "\t", "\x1c", " ", "́", "²", "\U0001F600"]


@pytest.fixture(scope="module")
def codec():
    with open(PATH, encoding="utf-8") as file:
        return bpe.BytePairCodec(file.read())


def test_ids_and_text_match_the_tokenizers_library(codec):
    library, rng = Tokenizer.from_file(PATH), random.Random(1)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    texts += ["".join(rng.choices("aeinrst", k=rng.randint(1, 63))) for _ in range(3000)]
    texts += ["a" * 5000, "ab" * 3000, " " * 5000, "=" * 3001, "aaab" * 2000]
    for text, packed in zip(texts, codec.encode_all(texts), strict=True):
        ids = library.encode(text, add_special_tokens=False).ids
        assert packed == codec.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == ids
        assert codec.decode(packed) == library.decode(ids, skip_special_tokens=False) == text


def test_cut_characters_decode_as_the_library_does(codec):
    library = Tokenizer.from_file(PATH)
    ids = library.encode("日本\U0001F600é", add_special_tokens=False).ids
    for i in range(len(ids)):
        for j in range(i, len(ids) + 1):
            assert codec.decode(np.array(ids[i:j], "<u4").tobytes()) == \
                library.decode(ids[i:j], skip_special_tokens=False)


def test_odd_rows(documents):
    docs = documents([(1, None), (1, ""), (None, "text"), (2, "text")]).withColumn("tokens", F.lit("old"))
    rows = bpe.tokenize(docs, PATH).collect()
    assert [len(r["tokens"]) for r in rows] == [0, 0, 4, 4]
    assert bpe.tokenize(docs.limit(0), PATH).count() == 0

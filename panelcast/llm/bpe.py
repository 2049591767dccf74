"""Byte-level BPE encoding and decoding with a published vocabulary.

An Aho-Corasick automaton of the tokens spelled backwards runs over pre-tokens from their
ends, many at a time, and finds the longest token that starts at each byte.  The encoder lays
such tokens end to end, accepts a neighbour only if plain merging would never join the two
across their border, and else steps back to a shorter token.  A text position found to lead
nowhere is not tried again, so the work is linear in the text and the result is exactly that
of applying the merges in order.  Decoding copies each token's bytes out of one long string
by an offset table.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.corpus import read

VOCABULARY = "byte_bpe_50k.json"
# Contractions, then runs of letters, digits or other signs with the space before them, then
# white space.
PRE_TOKENS = r"'(?:s|t|re|ve|m|ll|d)| ?(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
_REMEMBERED = 1 << 18
_TABLE_BITS = 21
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_TOGETHER = 1 << 20   # characters whose new pre-tokens are matched together
_LONG = 64   # longer pre-tokens are not remembered, which bounds the memory
_CHUNK = 1 << 16
_START = -1   # stands before the first token; anything may follow it


def byte_letters() -> dict[str, int]:
    """Letters that stand for bytes in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others follow from U+0100 in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Memo(dict):
    """Remembers results of ``make``; starts over when full."""

    def __init__(self, make) -> None:
        super().__init__()
        self.make = make

    def __missing__(self, key):
        if len(self) >= _REMEMBERED:
            self.clear()
        value = self[key] = self.make(key)
        return value


def _lots(texts: Iterable[str]) -> Iterator[list[str]]:
    """The texts in lots of about _TOGETHER characters."""
    lot, size = [], 0
    for text in texts:
        lot.append(text)
        size += len(text)
        if size > _TOGETHER:
            yield lot
            lot, size = [], 0
    if lot:
        yield lot


class BytePairCodec:
    """Encoder and decoder for a byte-level BPE vocabulary in tokenizers' JSON form."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        letters = byte_letters()
        raw = {t: bytes(letters[c] for c in t) for t in spec["model"]["vocab"]}
        ids = spec["model"]["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*ids.values(), *added.values()]) + 1
        self.bytes = [b""] * size
        for token, i in ids.items():
            self.bytes[i] = raw[token]
        self.parts: dict[int, tuple[int, int]] = {}
        self.rank: dict[tuple[int, int], int] = {}
        self.made_at: dict[int, int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (ids[left], ids[right]), ids[left + right]
            if whole in self.parts:
                raise ValueError(f"two merges make the token {left + right!r}")
            self.parts[whole], self.rank[pair], self.made_at[whole] = pair, rank, rank

        by_bytes = {self.bytes[i]: i for i in ids.values()}
        self.moves, self.rows, self.longest = _backward_automaton(by_bytes)
        # The longest shorter token that begins a token; -1 for single bytes.
        shorter = [-1] * size
        for token, i in by_bytes.items():
            shorter[i] = next((by_bytes[token[:n]] for n in range(len(token) - 1, 0, -1)
                               if token[:n] in by_bytes), -1)
        for content, i in added.items():
            self.bytes[i] = content.encode("utf-8")
        self.blob = np.frombuffer(b"".join(self.bytes), np.uint8)
        self.offsets = np.cumsum([0, *map(len, self.bytes)])
        self.special = {t: np.uint32(i).tobytes() for t, i in added.items()}
        names = "|".join(regex.escape(t) for t in sorted(added, key=len, reverse=True))
        self.special_pattern = regex.compile(f"({names})") if names else None
        self.pre_tokens = regex.compile(PRE_TOKENS)
        self.plain = [len(b) for b in self.bytes], shorter
        self.lengths, self.shorter = map(np.array, self.plain)
        # Whether a token may follow another: filled as pairs turn up.
        self.borders = _Memo(lambda left: _Memo(lambda right: self._compatible(left, right)))
        self.pairs, self.holds = np.zeros(1 << _TABLE_BITS, np.int64), np.zeros(1 << _TABLE_BITS, bool)
        self.words = dict(self.special)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Parts at one edge of a token, each with the rank of the merge that uses it up."""
        edge, until = [], float("inf")
        while True:
            edge.append((token, until))
            if token not in self.parts:
                return edge
            until, token = self.made_at[token], self.parts[token][side]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging in order leaves the border between two tokens alone.

        Parts x and y on either side join if their merge comes up while both still stand.
        Of equal merges the leftmost goes first: one inside the left token precedes the
        border, one inside the right token follows it.
        """
        for x, x_until in self._edge(left, 1):
            for y, y_until in self._edge(right, 0):
                rank = self.rank.get((x, y))
                if rank is not None and rank < x_until and rank <= y_until:
                    return False
        return True

    def _longest_tokens(self, data: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The longest token that starts at each byte of words that lie end to end in ``data``.

        Words have falling sizes; each step goes one byte back in those that still have one.
        """
        found, state = np.empty(len(data), np.int32), np.zeros(len(ends), np.int32)
        for back, count in enumerate(np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right"), 1):
            at = ends[:count] - back
            state = self.moves[self.rows[state[:count]] * 256 + data[at]]
            found[at] = self.longest[state]
        return found

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair of tokens, whether the second may follow the first; new pairs join the table."""
        pairs = (left.astype(np.int64) + 1) << 32 | right
        place = (pairs.view(np.uint64) * _SPREAD >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
        new = self.pairs[place] != pairs
        result = self.holds[place]
        if new.any():
            fresh, first, back = np.unique(pairs[new], return_index=True, return_inverse=True)
            holds = np.array([self._compatible(a, b) for a, b in zip(left[new][first].tolist(), right[new][first].tolist())])
            result[new] = holds[back]
            self.pairs[place[new][first]], self.holds[place[new][first]] = fresh, holds
        return result

    def _search(self, found: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where tokens start in words that merging in order has dealt with, and which ones.

        All words are searched in step.  One accepts its next token, or tries a shorter one, or
        takes back the last token and marks the place that it led to.
        """
        taken, chosen = np.zeros(len(found), bool), np.zeros(len(found), np.int32)
        before, dead = np.zeros(len(found) + 1, np.int64), np.zeros(len(found) + 1, bool)
        at, token, last = starts, found[starts], np.full(len(starts), _START, np.int64)
        while len(at):
            end = at + self.lengths[token]
            good = ~dead[end]
            good[good] = self._may_follow(last[good], token[good])
            taken[at[good]], chosen[at[good]], before[end[good]] = True, token[good], at[good]
            at, last = np.where(good, end, at), np.where(good, token, last)
            going = at < ends
            good, at, last, token, starts, ends = (v[going] for v in (good, at, last, token, starts, ends))
            token = np.where(good, found[at], self.shorter[token])
            while len(stuck := np.flatnonzero(token < 0)):
                dead[at[stuck]] = True
                at[stuck] = place = before[at[stuck]]
                taken[place], token[stuck] = False, self.shorter[chosen[place]]
                last[stuck] = np.where(place > starts[stuck], chosen[before[place]], _START)
        return taken, chosen[taken]

    def _encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each word with its ids."""
        packed = sorted(((w.encode("utf-8"), w) for w in words), key=lambda p: -len(p[0]))
        if not packed:
            return
        sizes = np.array([len(p) for p, _ in packed])
        ends = np.cumsum(sizes)
        found = self._longest_tokens(np.frombuffer(b"".join([p for p, _ in packed]), np.uint8), ends, sizes)
        # Steps over very long words would be many and small.
        n_long = np.searchsorted(-sizes, -_LONG)
        for i in range(n_long):
            yield packed[i][1], self._join(found[ends[i] - sizes[i]:ends[i]].tolist())
        taken, tokens = self._search(found, (ends - sizes)[n_long:], ends[n_long:])
        counts, ids = np.concatenate([[0], np.cumsum(taken)]), tokens.astype("<u4").tobytes()
        cuts = (4 * counts[np.append(ends - sizes, ends[-1])[n_long:]]).tolist()
        for (_, word), start, stop in zip(packed[n_long:], cuts, cuts[1:]):
            yield word, ids[start:stop]

    def _join(self, longest: list[int]) -> bytes:
        """Ids of the tokens that merging in order leaves of a pre-token."""
        size = len(longest)
        (lengths, shorter), borders = self.plain, self.borders
        tokens: list[int] = []
        border, dead, at, token = borders[_START], bytearray(size + 1), 0, longest[0]
        while True:
            end = at + lengths[token]
            if not dead[end] and border[token]:
                tokens.append(token)
                if end == size:
                    return array("I", tokens).tobytes()
                at, border, token = end, borders[token], longest[end]
                continue
            token = shorter[token]
            while token < 0:
                dead[at] = 1
                last = tokens.pop()
                at -= lengths[last]
                border, token = borders[tokens[-1] if tokens else _START], shorter[last]

    def _cut(self, text: str) -> list[str]:
        """Pre-tokens of a text, special strings among them."""
        pieces = self.special_pattern.split(text) if self.special_pattern else [text]
        words = self.pre_tokens.findall(pieces[0])
        for special, piece in zip(pieces[1::2], pieces[2::2]):
            words += [special, *self.pre_tokens.findall(piece)]
        return words

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        for lot in _lots(texts):
            cut = [self._cut(text) for text in lot]
            if len(self.words) > _REMEMBERED:
                self.words = dict(self.special)
            new = list(set(chain.from_iterable(cut)).difference(self.words))
            self.words.update(self._encode_words(new))
            for words in cut:
                yield b"".join(map(self.words.__getitem__, words))
            for word in new:
                if len(word) > _LONG:
                    del self.words[word]

    def encode(self, text: str) -> bytes:
        """Token ids of one text."""
        return next(self.encode_all([text]))

    def decode(self, tokens: bytes) -> str:
        """Text of the ids; bytes that are not UTF-8 become replacement characters."""
        ids, out = np.frombuffer(tokens, "<u4"), []
        for at in range(0, len(ids), _CHUNK):
            part = ids[at:at + _CHUNK]
            starts = self.offsets[part]
            sizes = self.offsets[part + 1] - starts
            ends = np.cumsum(sizes)
            out.append(self.blob[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])].tobytes())
        return b"".join(out).decode("utf-8", errors="replace")


def _backward_automaton(tokens: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Moves by row and byte, and each state's row and longest token, for tokens spelled backwards.

    A state stands for the start of some spelling; where it cannot go on, it moves as the
    state of its longest proper ending does.  States that cannot go on at all share that one's row.
    """
    children: list[dict[int, int]] = [{}]
    longest = [-1]
    for token, i in tokens.items():
        state = 0
        for byte in reversed(token):
            following = children[state].get(byte)
            if following is None:
                following = children[state][byte] = len(children)
                children.append({})
                longest.append(-1)
            state = following
        longest[state] = i
    moves, used = np.zeros((sum(map(bool, children)), 256), np.int32), 0
    rows, ending, level = np.zeros(len(children), np.int32), [0] * len(children), [0]
    while level:
        below = []
        for state in level:
            row = rows[ending[state]]
            if children[state]:
                moves[used], row, used = moves[row], used, used + 1
            rows[state] = row
            for byte, following in children[state].items():
                ending[following] = int(moves[row, byte])
                moves[row, byte] = following
                if longest[following] < 0:
                    longest[following] = longest[ending[following]]
                below.append(following)
        level = below
    return moves.ravel(), rows, np.array(longest, np.int32)


@lru_cache(maxsize=2)
def _codec(definition: str) -> BytePairCodec:
    return BytePairCodec(definition)


def vocabulary(spark: SparkSession, path: str | None = None):
    """Broadcast of a vocabulary file (about 2 MB), read on the driver.

    ``path`` defaults to VOCABULARY in the folder that TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_column(text: Column, definition) -> Column:
    """Token ids of ``text`` as binary, four bytes each; empty for a null text."""
    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        codec = _codec(definition.value)
        return pd.Series(list(codec.encode_all(t or "" for t in texts)), dtype=object)
    return encoded(text)


def decode_column(tokens: Column, definition) -> Column:
    """Text of packed token ids."""
    @F.pandas_udf("string")
    def decoded(packed: pd.Series) -> pd.Series:
        codec = _codec(definition.value)
        return pd.Series([codec.decode(p or b"") for p in packed], dtype=object)
    return decoded(tokens)


def tokenize(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``docs`` with a last column ``tokens``: the packed ids of ``text``.

    Rows stay as they are, repeated ones included; an existing ``tokens`` is replaced.
    """
    return docs.withColumn("tokens", encode_column(F.col("text"), vocabulary(docs.sparkSession, path)))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    definition = vocabulary(spark)
    docs = read(spark, data_dir, "documents").select(
        "doc_id", encode_column(F.col("text"), definition).alias("tokens"))
    return docs.select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(decode_column(F.col("tokens"), definition).cast("binary"), 256).alias("decoded_sha256"))

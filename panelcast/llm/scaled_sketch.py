"""Document fingerprints: every shingle hash below a fixed fraction of the hash range.

Unlike a sketch of fixed size, this one grows with its document, so a short text's share
inside a much longer one can be estimated, and the sketch of a union is the union of the
sketches.  The smallest hash always stays, so no text with words has an empty sketch.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
FRACTION = 1 / 8


def sketch(text: Column, fraction: float = FRACTION) -> Column:
    """Sorted distinct hashes kept of the text's word shingles, case ignored.

    Fewer words than a shingle count as one shingle; a null or blank text has none.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+", -1), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def kept(h: Column) -> Column:
        last = F.greatest(F.size(h) - SHINGLE_WORDS + 1, F.least(F.size(h), F.lit(1)))
        shingles = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(h, i, SHINGLE_WORDS)))
        bound = int(-2**63 + fraction * 2**64)
        return F.transform(F.array(shingles), lambda s: F.array_sort(F.array_distinct(F.concat(
            F.filter(s, lambda x: x < bound), F.array(F.array_min(s))))))[0]

    return F.transform(F.array(hashes), lambda h: F.when(F.size(h) > 0, kept(h)).otherwise(
        F.array().cast("array<long>")))[0]


def merge(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """Sketch of two texts' shingles taken together."""
    bound = int(-2**63 + fraction * 2**64)
    both = F.array_union(a, b)
    return F.array_sort(F.filter(both, lambda x: (x < bound) | (x == F.array_min(both))))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other has, from 0 to 1.

    Two texts without words are alike; one without words is unlike any other.
    """
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise(
        (F.size(a) == F.size(b)).cast("double"))


def fingerprint(kept: Column) -> Column:
    """A sketch as a string: 16 hex digits per hash."""
    return F.array_join(F.transform(kept, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def compare_edits(docs: DataFrame) -> DataFrame:
    """How alike each text's sketch is to its edited text's and to another document's.

    ``docs`` has (doc_id, text, sketch, edited, next_sketch); null texts count as empty.
    """
    sketched = docs.select(
        "doc_id", F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")).cast("binary"), 256).alias("edited_sha256"),
        F.col("sketch").alias("own"), sketch(F.col("edited")).alias("new"), F.col("next_sketch").alias("next"))
    return sketched.select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("new")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("new")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"))

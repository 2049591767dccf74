"""Reading the corpus tables and the word rule that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a maximal run of characters other than space, tab and the line breaks
# U+000A to U+000D.  ``bytes.split()`` cuts UTF-8 text at exactly these characters.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One table of the corpus folder, by a path that Spark's readers open."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def lower_words(text: str | None) -> list[bytes]:
    """UTF-8 words of ``text`` with A-Z lower-cased; none for a null text."""
    return text.encode("utf-8").lower().split() if text else []


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def id_bucket(doc_id: Column, modulus: int) -> Column:
    """crc32 of the id's decimal text, modulo ``modulus``: a stable split of documents."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus

"""Token counts for a lower-casing BPE vocabulary, without keeping any ids.

Each text is cut into pre-tokens, and only their frequencies are stored.  The tokenizer runs
once per distinct pre-token; its counts are then joined to the frequencies and summed.  The
most widespread pre-tokens, up to BROADCAST_PIECES short ones, are joined by broadcast, so
that common words never meet in one task; the others are joined by a shuffle.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm.bpe import vocabulary
from panelcast.llm.corpus import read
from panelcast.session import new_work_dir

VOCABULARY = "word_bpe_49k.json"
# Runs of letters, single digits, contractions, runs of other signs; white space is dropped.
PRE_TOKENS = r"\p{L}+|\p{N}|'(?:s|t|re|ve|m|ll|d)|[^\s\p{L}\p{N}]+"
BROADCAST_PIECES = 1 << 18
BROADCAST_LENGTH = 64
TOKEN_LIMIT = 2048
_PIECES = pa.struct([("piece", pa.string()), ("n", pa.int32())])


def pre_token_counts(text: str, special: regex.Pattern) -> Counter:
    """How often each pre-token occurs; a special string counts as one, in its own spelling."""
    counts: Counter = Counter()
    for i, part in enumerate(special.split(text)):
        if i % 2:
            counts[part] += 1
        else:
            # The vocabulary's lower case knows no final sigma.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            counts.update(_pre_tokens.findall(plain))
    return counts


_pre_tokens = regex.compile(PRE_TOKENS)


def _special_pattern(definition: str) -> regex.Pattern:
    names = [t["content"] for t in json.loads(definition)["added_tokens"]]
    return regex.compile("(" + "|".join(map(regex.escape, names)) + ")")


def _piece_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer for text that is normalized and cut already."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"   # a task has one core
    spec = json.loads(definition)
    spec["normalizer"] = None
    spec["pre_tokenizer"] = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True,
                             "use_regex": False}
    return Tokenizer.from_str(json.dumps(spec))


def piece_frequencies(docs: DataFrame, definition) -> DataFrame:
    """(row, doc_id, n_bytes, pieces) for every row: its pre-tokens and how often each occurs."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        special = _special_pattern(definition.value)
        for batch in batches:
            pieces, numbers, ends = [], [], [0]
            for text in batch["text"]:
                counts = pre_token_counts(text.as_py(), special)
                pieces.extend(counts.keys())
                numbers.extend(counts.values())
                ends.append(len(pieces))
            flat = pa.StructArray.from_arrays([pa.array(pieces, pa.string()), pa.array(numbers, pa.int32())],
                                              fields=list(_PIECES))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], batch["n_bytes"],
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)],
                names=["row", "doc_id", "n_bytes", "pieces"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                       F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return rows.mapInArrow(cut, "row long, doc_id long, n_bytes long, pieces array<struct<piece:string,n:int>>")


def _widespread(pieces: DataFrame) -> int:
    """The least power of two with at most BROADCAST_PIECES short pieces in so many documents."""
    levels = (pieces.where(F.length("piece") <= BROADCAST_LENGTH)
              .groupBy(F.floor(F.log2("n_docs")).cast("int").alias("level")).count().collect())
    lowest, total = 62, 0
    for level, count in sorted(levels, reverse=True):
        total += count
        if total > BROADCAST_PIECES:
            break
        lowest = level
    return 1 << lowest


def count_tokens(docs: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) for every row of ``docs`` (doc_id, text).

    Special strings inside texts are single tokens, as the tokenizers library has it.  Null
    texts count as empty and have no tokens; repeated rows and null ids are kept.  ``path``
    defaults to VOCABULARY in the folder that TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    definition = vocabulary(spark, path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))

    @F.pandas_udf("int")
    def tokens_in(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = _piece_tokenizer(definition.value)
        for pieces in batches:
            yield pd.Series([len(e.ids) for e in tokenizer.encode_batch(pieces.tolist(), add_special_tokens=False)],
                            dtype="int32")

    folder = new_work_dir(spark, "token-counts")
    (piece_frequencies(docs, definition).write.option("compression", "zstd")
     .option("parquet.dictionary.page.size", 1 << 24).parquet(f"{folder}/frequencies"))
    stored = spark.read.parquet(f"{folder}/frequencies")
    uses = stored.select("row", F.inline("pieces"))
    (uses.groupBy("piece").agg(F.count("*").alias("n_docs")).withColumn("tokens", tokens_in("piece"))
     .write.parquet(f"{folder}/pieces"))
    pieces = spark.read.parquet(f"{folder}/pieces")

    common = (F.col("n_docs") >= _widespread(pieces)) & (F.length("piece") <= BROADCAST_LENGTH)
    frequent = F.broadcast(pieces.where(common).select("piece", "tokens"))
    rare = pieces.where(~common).select("piece", "tokens")
    joined = uses.join(frequent, "piece").unionByName(
        uses.join(frequent, "piece", "left_anti").join(rare, "piece"))
    sums = joined.groupBy("row").agg(F.sum(F.col("n").cast("long") * F.col("tokens")).alias("n_tokens"))
    return (stored.select("row", "doc_id", "n_bytes").join(sums, "row", "left")
            .select("doc_id", "n_bytes", F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens")))


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context of TOKEN_LIMIT."""
    return count_tokens(read(spark, data_dir, "documents")).withColumn(
        "over_limit", F.col("n_tokens") > TOKEN_LIMIT)

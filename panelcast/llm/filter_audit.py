"""How quality filters interact: what each removes in every order they could run in.

Documents are first counted by the set of filters that they fail, a mask with one bit per
filter.  A recursive query then extends orders of filters by each unused letter, carries the
bits already applied, and reads off each step's effect from the mask counts.  Texts are read
once, whatever the number of orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.corpus import read
from panelcast.session import new_work_dir

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 3
SYMBOLS = "[#$%&*|]"
# Letters of the filters, each with the next higher bit of the mask.
SHORT, REPETITIVE, CAPITALS, SYMBOLIC, COPY = FILTERS = "ABCDE"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def bit(letter: str) -> int:
    return 1 << FILTERS.index(letter)


def text_failures(text: Column, words: Column) -> Column:
    """Mask of the filters that a text fails by itself."""
    n_words = F.size(words)
    failures = {
        SHORT: n_words < MIN_WORDS,
        REPETITIVE: 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * n_words,
        CAPITALS: 100 * F.regexp_count(text, F.lit("[A-Z]")) > MAX_CAPITAL_PERCENT * F.char_length(text),
        SYMBOLIC: text.rlike(SYMBOLS),
    }
    return sum((F.when(fails, bit(letter)).otherwise(0) for letter, fails in failures.items()), F.lit(0))


def mask_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, cells): per language, the documents, good and toxic ones of each failure mask.

    Of equal texts the one with the smallest id passes the copy filter; a null id comes last,
    and of rows that repeat an id one passes.  Copies are counted together before they are
    compared, so a large group of them does not meet in one task.  Of repeated labels the
    largest counts.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"),
                        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"))
    masks = split.select("doc_id", "part", text_failures(F.col("text"), F.col("words")).alias("mask"),
                         F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("same"))
    judged = labels.groupBy("doc_id").agg(F.max(F.expr("int(quality <=> 1)")).alias("good"),
                                          F.max(F.expr("int(toxic <=> 1)")).alias("toxic"))
    group = ["same", "part", "mask", "good", "toxic"]
    copies = (masks.join(judged, "doc_id", "left").na.fill(0, ["good", "toxic"])
              .groupBy(*group).agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id")))
    order = Window.partitionBy("same").orderBy(F.col("first_id").asc_nulls_last(), *group[1:])
    first = (F.row_number().over(order) == 1).cast("long")
    parts = copies.withColumn("first", first).select("part", "good", "toxic", F.inline(F.array(
        F.struct("mask", F.col("first").alias("n")),
        F.struct((F.col("mask") + bit(COPY)).alias("mask"), (F.col("n") - F.col("first")).alias("n")))))
    return (parts.groupBy("part", "mask")
            .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
                 F.sum(F.col("n") * F.col("toxic")).alias("toxic"))
            .groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells")))


def _total(column: str, condition: str) -> str:
    """SQL for the sum of a column over the cells that meet a condition."""
    return f"aggregate(cells, 0L, (total, c) -> total + if({condition}, c.{column}, 0L))"


REMOVED = "c.mask & applied = 0 AND c.mask & letter_bit != 0"
ORDERS = f"""
WITH RECURSIVE orders (part, filter_order, applied, steps) AS (
    SELECT part, '', 0,
           CAST(array() AS array<struct<{', '.join(f'{c}: bigint' for c in COUNTS)}>>)
    FROM {{cells}}
  UNION ALL
    SELECT part, concat(filter_order, letter), applied | letter_bit,
           concat(steps, array(named_struct(
               'kept', {_total('n', 'c.mask & (applied | letter_bit) = 0')},
               'removed', {_total('n', REMOVED)},
               'redundant', {_total('n', 'c.mask & applied != 0 AND c.mask & letter_bit != 0')},
               'unique_fails', {_total('n', 'c.mask = letter_bit')},
               'good_lost', {_total('good', REMOVED)},
               'toxic_lost', {_total('toxic', REMOVED)})))
    FROM (SELECT o.*, letter, shiftleft(1, instr('{FILTERS}', letter) - 1) AS letter_bit
          FROM orders AS o LATERAL VIEW explode(array_except(split('{FILTERS}', ''), split(filter_order, ''))) AS letter)
    JOIN {{cells}} USING (part)
)
SELECT part, filter_order, CAST(place + 1 AS int) AS step, step.*,
       sum(step.removed) OVER (PARTITION BY part, substr(filter_order, place + 1, 1)) AS shapley
FROM orders LATERAL VIEW posexplode(steps) AS place, step
WHERE length(filter_order) = {len(FILTERS)}
LIMIT ALL
"""


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per language, order of the filters and step, with that step's counts.

    ``kept`` remain after the step and ``removed`` go in it; ``redundant`` fail its filter but
    went earlier; ``unique_fails`` fail no other filter; ``good_lost`` and ``toxic_lost`` are
    the removed ones so labelled; ``shapley`` sums what the filter removes over all orders.
    Null texts count as empty, and a null language as the part ''.  No documents, no rows.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "filter-audit")
    mask_cells(docs, labels).write.parquet(path)
    return spark.sql(ORDERS, cells=spark.read.parquet(path))


def language_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filter audit of the documents table."""
    return audit(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))

import random

import pytest
from pyspark.sql import functions as F

from panelcast.llm import scaled_sketch as sk


@pytest.fixture()
def words():
    rng = random.Random(6)
    return lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))


def test_containment_of_unequal_texts(spark, words):
    long, short = words(6000), words(900)
    mixed = long + " " + short
    row = spark.createDataFrame([(long, short, mixed)], "a string, b string, c string").select(
        *[sk.sketch(F.col(c)).alias(c) for c in "abc"]).select(
        sk.likeness(F.col("b"), F.col("c")).alias("inside"), sk.likeness(F.col("a"), F.col("b")).alias("apart"),
        F.size("a").alias("kept"), F.size(F.array_except("c", sk.merge(F.col("a"), F.col("b")))).alias("seam")).first()
    assert row["inside"] > 0.97 and row["apart"] < 0.03
    assert row["kept"] == pytest.approx(6000 / 8, rel=0.15)
    assert row["seam"] <= 4      # only shingles across the seam are new


def test_half_shared_text_and_odd_rows(spark, words):
    start, one, two = words(800), words(800), words(800)
    rows = [(start + " " + one, start + " " + two), (None, ""), ("", " \n"), ("One two", "one\ttwo"), ("a", None)]
    got = [r[0] for r in spark.createDataFrame(rows, "a string, b string").select(
        sk.likeness(sk.sketch(F.col("a")), sk.sketch(F.col("b")))).collect()]
    assert got[0] == pytest.approx(0.5, abs=0.1)
    assert got[1:] == [1.0, 1.0, 1.0, 0.0]
    assert spark.range(1).select(sk.fingerprint(F.array(F.lit(-1), F.lit(10)))).first()[0] == "f" * 16 + "0" * 15 + "a"

import random

from pyspark.sql import functions as F

from panelcast.llm import chat_format

# Turns below are made up for the tests.
ODD = ["<|end|>\n", "<|turn|>", r"<\|end|>", r"<\\|", "<", "|", "<|", "\\", "", "\n", "é", "\U0001F600", "assistant", None]
SCHEMA = "conv_id long, turn long, role string, text string"


def test_any_text_reads_back(spark):
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", "assistant", "<|end|>", None]),
             "".join(rng.choice(ODD[:-1]) for _ in range(rng.randint(0, 6)))) for c in range(60) for t in range(4)]
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("parts", chat_format.text_part(F.col("text")))
    whole = chat_format.format_conversations(turns.withColumn("formatted", F.lit("clashing name")))
    read = whole.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("t"),
                        chat_format.learned_text(F.col("formatted"), F.col("loss_spans")).alias("l")).collect()
    assert len(read) == 60
    for r in read:
        own = [(role or "", text) for c, _, role, text in rows if c == r["conv_id"]]
        assert [tuple(t) for t in r["t"]] == own
        assert r["l"] == [text for role, text in own if role == "assistant"]


def test_attachments_keep_their_place_and_size(spark):
    part = {"text": None, "ref": None, "width": None, "height": None, "seconds": None, "pages": None}
    parts = [part | {"kind": "text", "text": "see "}, part | {"kind": "image", "ref": "a.png", "width": 57, "height": 28},
             part | {"kind": "audio", "ref": "b.wav", "seconds": 1.5}, part | {"kind": "text", "text": "<|image|>"},
             part | {"kind": "document", "ref": "c.pdf", "pages": 2}]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "user", None)],
                                  f"conv_id long, turn long, role string, parts array<{chat_format.PART}>")
    row = chat_format.format_conversations(turns).first()
    assert row["formatted"] == ("<|turn|>user<|content|>see <|image|><|audio|><\\|image|><|document|><|end|>\n"
                                "<|turn|>user<|content|><|end|>\n")
    assert [tuple(a) for a in row["attachments"]] == [
        ("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c.pdf", 600)]


def test_order_of_odd_rows(spark):
    rows = [(None, 1, "user", "b"), (None, 1, "user", "a"), (None, None, "system", "x"), (None, 1, "user", "a")]
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("parts", chat_format.text_part(F.col("text")))
    whole = chat_format.format_conversations(turns)
    assert [t["text"] for t in whole.select(chat_format.read_turns(F.col("formatted"))).first()[0]] == ["x", "a", "a", "b"]
    assert chat_format.conversation_digests(turns.limit(0)).count() == 0

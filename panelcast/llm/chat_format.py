"""Chat formatting: conversations with typed content parts as one training string each.

A turn's content is a list of parts.  Text is escaped so that it can't pose as a control
string; images, audio and documents become placeholders in their place, and are recorded
as attachments with the number of tokens each will expand to.  The result carries the
spans that a training loss covers: what assistants say.

    <|turn|>role<|content|>text<|end|>

Control strings begin with "<|".  Inside texts a backslash goes between the two signs; one
more is added where backslashes already stand there, so reading back is exact.
Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART = ("struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>")
TURN, CONTENT, END = "<|turn|>", "<|content|>", "<|end|>\n"
LEARNED_ROLE = "assistant"
# Tokens an attachment expands to: per square patch of an image, per second, per page.
PATCH_PIXELS, TOKENS_PER_SECOND, TOKENS_PER_PAGE = 28, 25, 300


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def text_part(text: Column) -> Column:
    """A content list with one text part."""
    whole = F.struct(F.lit("text"), text, *[F.lit(None)] * 5)
    return F.array(whole).cast(f"array<{PART}>")


def _visit(parts: Column) -> tuple[Column, Column]:
    """Flattened content, and the attachments in their order."""
    content = F.array_join(F.transform(parts, lambda p: F.when(
        p["kind"] == "text", escape(F.coalesce(p["text"], F.lit("")))).otherwise(
        F.concat(F.lit("<|"), escape(F.coalesce(p["kind"], F.lit("unknown"))), F.lit("|>")))), "")

    def patches(side: Column) -> Column:
        return F.ceil(F.coalesce(side, F.lit(0)) / PATCH_PIXELS)

    def attachment(p: Column) -> Column:
        tokens = (F.when(p["kind"] == "image", patches(p["width"]) * patches(p["height"]))
                  .when(p["kind"] == "audio", F.ceil(F.coalesce(p["seconds"], F.lit(0.0)) * TOKENS_PER_SECOND))
                  .when(p["kind"] == "document", F.coalesce(p["pages"], F.lit(0)) * TOKENS_PER_PAGE)
                  .otherwise(0))
        return F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), tokens.cast("long").alias("tokens"))

    others = F.filter(parts, lambda p: ~F.coalesce(p["kind"] == "text", F.lit(False)))
    return content, F.transform(others, attachment)


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans, attachments) from rows (conv_id, turn, role, parts).

    ``parts`` is an array of PART structs; null counts as no parts, a null role or text as
    empty.  Turns go by number, null first; equal numbers by role, then content, and
    repeated rows stay.  A null conv_id is a conversation of its own.  ``loss_spans`` are
    (start, end) code points of ``formatted``.  Further columns are ignored.
    """
    parts = F.coalesce(F.col("parts").cast(f"array<{PART}>"), F.array().cast(f"array<{PART}>"))
    flat = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts"))
    content, attachments = _visit(F.col("parts"))
    rendered = flat.select("conv_id", F.struct(
        "turn", "role", content.alias("content"), attachments.alias("attachments")).alias("said"))
    whole = rendered.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def head(t: Column) -> Column:
        return F.concat(F.lit(TURN), escape(t["role"]), F.lit(CONTENT))

    def place(state: Column, t: Column) -> Column:
        start = state["at"] + F.char_length(head(t))
        end = start + F.char_length(t["content"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(END)).alias("at"), F.when(
            t["role"] == LEARNED_ROLE, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return whole.select(
        "conv_id",
        F.array_join(F.transform("said", lambda t: F.concat(head(t), t["content"], F.lit(END))), "").alias("formatted"),
        F.aggregate("said", start, place, lambda state: state["spans"]).alias("loss_spans"),
        F.flatten(F.transform("said", lambda t: t["attachments"])).alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """Array of (role, text) read back from a formatted conversation; placeholders stay."""
    pieces = F.split(formatted, r"<\|turn\|>", -1)

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, CONTENT, 1)
        start = F.char_length(role) + len(CONTENT)
        text = F.substring(piece, start + 1, F.char_length(piece) - start - len(END))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.slice(pieces, 2, F.size(pieces)), turn)


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """Array of the texts under the loss mask, unescaped."""
    return F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, s["start"] + 1, s["end"] - s["start"])))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what its formatted string says when read back, as counts and digests."""
    whole = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(learned_text(F.col("formatted"), F.col("loss_spans")), "").alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))

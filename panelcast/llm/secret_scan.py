"""Credentials in text: three fixed patterns plus a battery of randomness tests.

The fixed patterns find assignments to secret-like names, cloud access keys and long hex
strings.  The battery looks at the other long tokens that mix letters and digits.  It
infers each token's encoding (hex, base32, base36 or base64), maps characters to their
place in that alphabet and asks whether they could be uniform random draws: chi-squared
over the alphabet, runs above and below its middle, and lag-one serial correlation.
Random tokens have evenly spread p-values and written ones pile up near zero, so each
length class gets its own p-value cut-off, set over all documents so that the estimated
share of written tokens among the reported ones stays below a false-discovery rate.
Copies of a token count once there, so that repeated documents do not move the cut-offs.

Everything is DataFrame expressions; positions are code points, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.corpus import read
from panelcast.llm.scans import bind, running

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ASSIGN_NAMES = ["password", "passwd", "secret", "token", "apikey", "api_key"]
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
# 20 characters or more; "=" only as padding at the end, so the value after NAME= is a token of its own.
RUN = (r"(?<![A-Za-z0-9+/_-])(?:[A-Za-z0-9+/_-]{20,}+(?:={1,6}+(?![A-Za-z0-9+/_=-]))?+"
       r"|(?=[A-Za-z0-9+/_=-]{20})[A-Za-z0-9+/_-]{14,19}+={1,6}+(?![A-Za-z0-9+/_=-]))")
KINDS = ["assign", "access", "hex", "random"]

# Alphabets in coding order, narrowest first; the first that holds a whole token is its encoding.
ENCODINGS = [
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_="),
]
LENGTH_CLASSES = [20, 28, 40, 64]
FALSE_DISCOVERY_RATE = 0.05
BINS = 20

_SPAN = "array<struct<start:long,kind:int,end:long,match:string>>"
_FAR = 2**62        # beyond the end of any text
_STRETCH = 1024     # code points of a text that are searched for one position


def _matches(text: Column, pattern: str, kind: int, possible: Column) -> Column:
    """Spans of all matches.  The pieces between them give the positions."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.transform(F.arrays_zip(F.split(text, pattern, -1).alias("piece"), found.alias("match")), lambda p: F.struct(
        p["match"].alias("match"), F.coalesce(F.char_length(p["match"]), F.lit(0)).cast("long").alias("size"),
        F.char_length(p["piece"]).cast("long").alias("gap")))

    def placed(pieces: Column) -> Column:
        ends = running(F.transform(pieces, lambda p: p["gap"] + p["size"]), lambda a, b: a + b, 0)
        spans = F.transform(F.arrays_zip(pieces.alias("piece"), ends.alias("end")), lambda p: F.struct(
            (p["end"] - p["piece"]["size"]).alias("start"), F.lit(kind).alias("kind"), p["end"].alias("end"),
            p["piece"]["match"].alias("match")))
        return F.filter(spans, lambda s: s["match"].isNotNull())

    return F.when(possible, bind(pieces, placed)).otherwise(F.array().cast(_SPAN))


def _reach(spans: Column) -> Column:
    """The furthest end among each span and those before it."""
    return running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b), 0)


def _apart(tokens: Column, found: Column) -> Column:
    """The ``tokens`` that overlap no span of ``found``; both are spans, of different kinds."""
    def judged(spans: Column) -> Column:
        # A token keeps clear of the spans that start before it and of those that start after it.
        ends = running(F.transform(spans, lambda s: F.when(s["kind"] < 3, s["end"]).otherwise(0)),
                       lambda a, b: F.greatest(a, b), 0)
        starts = F.reverse(running(F.transform(F.reverse(spans), lambda s: F.when(
            s["kind"] < 3, s["start"]).otherwise(_FAR)), lambda a, b: F.least(a, b), _FAR))
        near = F.arrays_zip(spans.alias("span"), ends.alias("before"), starts.alias("after"))
        clear = F.filter(near, lambda n: (n["span"]["kind"] == 3) & (n["before"] <= n["span"]["start"])
                         & (n["after"] >= n["span"]["end"]))
        return F.transform(clear, lambda n: n["span"])

    both = (F.size(tokens) > 0) & (F.size(found) > 0)
    return F.when(both, bind(F.array_sort(F.concat(tokens, found)), judged)).otherwise(tokens)


def base_spans(text: Column) -> Column:
    """Spans of the three fixed patterns; a null text has none."""
    lowered, any_run = F.lower(text), text.rlike(HEX)
    named = F.lit(False)
    for name in ASSIGN_NAMES:
        named = named | lowered.contains(name)
    assigns = F.filter(_matches(text, ASSIGN, 0, named),
                       lambda s: F.char_length(F.regexp_extract(s["match"], ASSIGN, 2)) >= 8)
    return F.concat(assigns, _matches(text, ACCESS, 1, text.contains("AKIA")),
                    _matches(text, HEX, 2, any_run))


def _upper_tail(z: Column) -> Column:
    """Normal upper-tail probability, by the logistic approximation (error below 0.0002)."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.070566 * z * z * z)))


def _sum_of_squares(values: Column) -> Column:
    """Sum of the squared frequencies of the distinct values."""
    def count(state: Column, v: Column) -> Column:
        # Of c equal values the first adds 1, the next 3 and so on, c * c in all.
        adds = F.when(v == state["last"], state["adds"] + 2).otherwise(1.0)
        return F.struct(v.alias("last"), adds.alias("adds"), (state["total"] + adds).alias("total"))

    none = F.struct(F.lit(None).cast("double").alias("last"), F.lit(0.0).alias("adds"), F.lit(0.0).alias("total"))
    return F.aggregate(F.array_sort(values), none, count, lambda state: state["total"])


def randomness(token: Column) -> Column:
    """Combined p-value of the three tests under "characters are uniform random draws"."""
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(token.rlike(pattern), F.lit(letters)).otherwise(alphabet)

    def values(letters: Column) -> Column:
        return F.struct(
            F.char_length(token).cast("double").alias("n"), F.char_length(letters).cast("double").alias("k"),
            F.transform(F.split(token, ""), lambda c: (F.instr(letters, c) - 1).cast("double")).alias("values"))

    def sums(s: Column) -> Column:
        middle = (s["k"] - 1) / 2
        return F.struct(
            s["n"].alias("n"), s["k"].alias("k"), s["values"].alias("values"), middle.alias("middle"),
            F.size(F.filter(s["values"], lambda v: v > middle)).cast("double").alias("high"),
            (F.aggregate(s["values"], F.lit(0.0), lambda total, v: total + v) / s["n"]).alias("mean"),
            F.arrays_zip(F.slice(s["values"], 1, F.size(s["values"]) - 1).alias("x"),
                         F.slice(s["values"], 2, F.size(s["values"]) - 1).alias("y")).alias("pairs"))

    def tests(s: Column) -> Column:
        n, k, high, middle, mean = s["n"], s["k"], s["high"], s["middle"], s["mean"]
        df = k - 1
        spread = 2 / (9 * df)
        excess = F.greatest(F.lit(0.0), _sum_of_squares(s["values"]) * k / n - n)
        chi = (F.cbrt(excess / df) - (1 - spread)) / F.sqrt(spread)
        changes = F.size(F.filter(s["pairs"], lambda p: (p["x"] > middle) != (p["y"] > middle)))
        expected = 2 * high * (n - high) / n
        runs = (changes - expected) / F.sqrt(F.greatest(
            F.lit(0.25), expected * (expected - 1) / (n - 1)))
        power = F.aggregate(s["values"], F.lit(0.0), lambda total, v: total + (v - mean) * (v - mean))
        lagged = F.aggregate(s["pairs"], F.lit(0.0), lambda total, p: total + (p["x"] - mean) * (p["y"] - mean))
        serial = bind(power, lambda power: F.when(
            power > 0, (lagged / power + 1 / n) * F.sqrt(n)).otherwise(F.sqrt(n)))
        return F.array(chi, F.abs(runs), F.abs(serial))

    def combined(z: Column) -> Column:
        lowest = F.least(_upper_tail(z[0]), 2 * _upper_tail(z[1]), 2 * _upper_tail(z[2]))
        return 1 - F.pow(1 - F.least(F.lit(1.0), lowest), F.lit(3.0))

    return bind(bind(bind(bind(alphabet, values), sums), tests), combined)


def _length_class(length: Column) -> Column:
    return sum((length >= at).cast("int") for at in LENGTH_CLASSES[1:])


def candidates(text: Column, found: Column) -> Column:
    """Long tokens with letters and digits outside the spans ``found``, with their p-value bin."""
    tokens = F.filter(_matches(text, RUN, 3, text.rlike(RUN)), lambda t: (
        t["match"].rlike("[0-9]") & t["match"].rlike("[A-Za-z]")))
    return F.transform(bind(tokens, lambda tokens: _apart(tokens, found)), lambda t: F.struct(
        t.alias("span"), _length_class(t["end"] - t["start"]).alias("class"),
        F.least(F.floor(randomness(t["match"]) * BINS), F.lit(BINS - 1)).cast("int").alias("bin")))


def cutoffs(scanned: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> dict[int, int]:
    """Lowest p-value bin to report in each length class, from the corpus's distinct candidates.

    The upper half of the p-values, and all but the lowest bin, each give an estimate of how
    many tokens are random; the lower one holds.  What lies above a cut-off beyond their even
    share is taken to be written text.
    """
    tokens = scanned.select(F.explode("candidates").alias("c")).select(
        "c.class", "c.bin", F.xxhash64("c.span.match").alias("token")).distinct()
    counts = tokens.groupBy("class", "bin").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("class")
    above = whole.orderBy(F.desc("bin"))
    random = [F.sum(F.when(F.col("bin") >= low, F.col("n")).otherwise(0)).over(whole) / (1 - low / BINS)
              for low in (1, BINS // 2)]
    judged = counts.withColumn("reported", F.sum("n").over(above)).withColumn("random", F.least(*random))
    written = F.col("reported") - F.col("random") * (1 - F.col("bin") / BINS)
    rows = judged.where(written <= rate * F.col("reported")).groupBy("class").agg(F.min("bin").alias("bin"))
    return {r["class"]: r["bin"] for r in rows.collect()}   # one row per length class


def scan(docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """``docs`` with a last column ``secret_spans``: (start, kind, end, match) by start, then kind.

    Fixed-pattern spans may overlap one another; random tokens overlap none of them.  A
    null or empty text has an empty array.  An existing ``secret_spans`` is replaced.
    """
    packed = docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    based = packed.withColumn("base", base_spans(F.col("text")))
    scanned = based.withColumn("candidates", candidates(F.col("text"), F.col("base")))
    cut = cutoffs(scanned, rate)

    def reported(c: Column) -> Column:
        out = F.lit(False)
        for length_class, at in cut.items():
            out = out | ((c["class"] == length_class) & (c["bin"] >= at))
        return out

    extra = F.transform(F.filter("candidates", reported), lambda c: c["span"])
    spans = F.array_sort(F.concat("base", extra))
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c != "secret_spans"]
    return scanned.select(*kept, spans.alias("secret_spans"))


def redact(docs: DataFrame, placeholder: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; other columns and clean texts stay.

    Overlapping spans are replaced once, as one stretch.
    """
    # Finding a position in a string means counting from its start, so long texts go in stretches.
    stretches = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{_STRETCH}}}"), F.lit(0))

    def between(stretches: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / _STRETCH).cast("int")
        near = F.slice(stretches, first + 1, (F.ceil(end / _STRETCH) - first).cast("int"))
        return F.substring(F.array_join(near, ""), (start - first * _STRETCH + 1).cast("int"), (end - start).cast("int"))

    def joined(stretches: Column) -> Column:
        starts = F.concat(F.transform("secret_spans", lambda s: s["start"]),
                          F.array(F.char_length("text").cast("long")))
        ends = F.concat(F.array(F.lit(0).cast("long")), _reach(F.col("secret_spans")))
        gaps = F.filter(F.arrays_zip(ends.alias("start"), starts.alias("end")), lambda g: g["start"] <= g["end"])
        return F.array_join(F.transform(gaps, lambda g: between(stretches, g["start"], g["end"])), placeholder)

    cleaned = bind(stretches, joined)
    text = F.when(F.size("secret_spans") > 0, cleaned).otherwise(F.col("text"))
    return scan(docs).select(*[text.alias(c) if c == "text" else c for c in docs.columns])


def span_list(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the fixed-pattern spans, all spans."""
    found = scan(read(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("secret_spans", lambda s: s["kind"])
    count = [F.size(F.array_remove(kinds, k)) for k in range(len(KINDS))]
    count = [(F.size(kinds) - others).cast("long") for others in count]
    base = F.filter("secret_spans", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id", count[0].alias("n_assign"), count[1].alias("n_access"), count[2].alias("n_hex"),
        F.sha2(span_list(base).cast("binary"), 256).alias("base_sha256"),
        span_list(F.col("secret_spans")).alias("spans"), count[3].alias("n_random"))

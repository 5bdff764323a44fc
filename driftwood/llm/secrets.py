"""Secrets in text: known formats, and strings too random to be words.

All work is done by column expressions inside Spark's own operators.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.matches import bound, match_spans

#: Assignments to telling names, access key ids, long hexadecimal strings:
#: kind, pattern, group that holds the value, least length of the value.
FORMATS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]

#: Strings that may be random: a run of key characters.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
WINDOW = 20

#: Character classes of candidates and the entropy, in bits per character,
#: that some window must reach. Twenty random characters reach about 3.4 of
#: at most 4 bits in hexadecimal, and about 4.1 of at most 4.3 in base 64;
#: words and file names stay below.
CLASSES = [(r"^[0-9A-Fa-f]+$", 3.0), (r"^[A-Za-z0-9+/_-]+$", 3.8)]

#: Harmless strings of high entropy: numbers, words without a digit, secret
#: keys of documentation, digests of empty input, UUIDs.
ALLOWED = [
    r"^[0-9]+$", r"^[^0-9]+$", r"^[A-Za-z0-9+/]{30}EXAMPLEKEY$",
    r"^d41d8cd98f00b204e9800998ecf8427e$", r"^da39a3ee5e6b4b0d3255bfef95601890afd80709$",
    r"^e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855$",
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
]

#: Words that make the part around them harmless, up to the next separator,
#: but not what else stands in a path or a joined name.
HARMLESS = r"(?i)(?:abcdefghij|0123456789abcdef|example)"
HARMLESS_PART = rf"(?i)(?<![a-z0-9+])[a-z0-9+]*?{HARMLESS}[a-z0-9+]*[/_-]?"

KINDS = [kind for kind, *_ in FORMATS] + ["entropy"]


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy of any ``window`` consecutive characters of a candidate, in bits.

    The window slides by one character at a time. Its character counts, and
    the sum of c * log2(c) over them, are updated by the character that
    enters and the one that leaves. Counts take five bits each, twelve to a
    number, so ``window`` is at most 30.
    """
    weight = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 2)])
    first, last, each = ord("+"), ord("z"), 12

    def number(code: Column) -> Column:
        return F.floor((code - first) / each).cast("int")

    def shift(code: Column) -> Column:
        return (code - first) % each * 5

    def count(counts: Column, code: Column) -> Column:
        return F.call_function("shiftright", F.get(counts, number(code)), shift(code)).bitwiseAND(31).cast("int")

    def unit(code: Column, i: Column) -> Column:
        return F.when(number(code) == i, F.call_function("shiftleft", F.lit(1).cast("long"), shift(code))).otherwise(0)

    def slide(state: Column, step: Column) -> Column:
        entering, leaving, counts = step["entering"], step["leaving"], state["counts"]
        more, less = count(counts, entering), count(counts, leaving)
        change = F.when(entering.eqNullSafe(leaving), F.lit(0.0)).otherwise(
            F.get(weight, more + 1) - F.get(weight, more)
            + F.coalesce(F.get(weight, less - 1) - F.get(weight, less), F.lit(0.0)))
        return bound(state["total"] + change, lambda total: F.struct(
            F.transform(counts, lambda c, i: c + unit(entering, i) - unit(leaving, i)).alias("counts"),
            total.alias("total"),
            F.when(step["full"], F.least(state["least"], total)).otherwise(state["least"]).alias("least")))

    start = F.struct(F.array_repeat(F.lit(0).cast("long"), (last - first) // each + 1).alias("counts"),
                     F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"))
    steps = bound(F.transform(F.split(value, ""), F.ascii), lambda codes: F.transform(codes, lambda c, i: F.struct(
        c.alias("entering"), F.get(codes, i - window).alias("leaving"), (i >= window - 1).alias("full"))))
    return F.lit(math.log2(window)) - F.aggregate(steps, start, slide, lambda s: s["least"]) / window


def candidates(text: Column) -> Column:
    """Spans of long runs of key characters, less the allow-list."""
    return F.filter(match_spans(text, CANDIDATE), lambda s: ~allowed(s["value"]))


def allowed(value: Column) -> Column:
    return F.array_contains(F.array(*[value.rlike(p) for p in ALLOWED]), True)


def looks_random(value: Column) -> Column:
    """Whether a candidate has a window of high entropy outside its harmless parts."""
    def suspicious(piece: Column) -> Column:
        least = F.lit(float("inf"))
        for pattern, bits in reversed(CLASSES):
            least = F.when(piece.rlike(pattern), F.lit(bits)).otherwise(least)
        return highest_entropy(piece) >= least

    pieces = F.when(value.rlike(HARMLESS), F.split(value, HARMLESS_PART)).otherwise(F.array(value))
    return F.exists(F.filter(pieces, lambda piece: (F.length(piece) >= WINDOW) & ~allowed(piece)), suspicious)


def overlaps(spans: Column, other: Column) -> Column:
    """Whether any of ``spans``, in order and apart from each other, shares a character with ``other``.

    Halving steps count the spans that start before the end of ``other``; the
    last of these reaches furthest.
    """
    steps = F.array(*[F.lit(1 << k) for k in range(28, -1, -1)])
    before = F.aggregate(steps, F.lit(0), lambda n, step: F.when(
        F.get(spans, n + step - 1)["start"] < other["end"], n + step).otherwise(n))
    return F.coalesce(F.get(spans, before - 1)["end"] > other["start"], F.lit(False))


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: (key, spans), spans an array of (start, kind, end, value).

    Positions count characters, ends are exclusive; spans are in order of
    start, then kind as in ``KINDS``. Spans of known formats are all kept. A
    random-looking string is added where it overlaps none of them. Null and
    empty text have no spans; repeated rows are each answered. The work grows
    in proportion to the text, also for a single unbroken string.
    """
    body = F.coalesce(F.col(text), F.lit(""))

    def labelled(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end"),
            s["value"].alias("value")))

    def long_enough(spans: Column, least: int) -> Column:
        return F.filter(spans, lambda s: F.length(s["value"]) >= least)

    known = [kind for kind, *_ in FORMATS]
    found = docs.select(F.col(key).alias(key), F.struct(
        *[labelled(kind, long_enough(match_spans(body, pattern, group), least)).alias(kind)
          for kind, pattern, group, least in FORMATS],
        labelled("entropy", candidates(body)).alias("entropy")).alias("found"))

    def merged(found: Column) -> Column:
        added = F.filter(found["entropy"], lambda r: (
            ~reduce(or_, [overlaps(found[kind], r) for kind in known]) & looks_random(r["value"])))
        return F.array_sort(F.concat(*[found[kind] for kind in known], added))

    names = F.array(*[F.lit(k) for k in KINDS])
    spans = F.transform(bound(F.col("found"), merged), lambda s: F.struct(
        s["start"].alias("start"), F.get(names, s["kind"]).alias("kind"), s["end"].alias("end"), s["value"].alias("value")))
    return found.select(key, spans.alias("spans"))


def span_list(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts per known format, their digest, and all spans."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))

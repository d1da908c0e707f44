"""Personal data in texts: fixed patterns, and identifiers found by the company they keep.

Patterns find e-mail addresses, IP addresses, card and phone numbers. These seeds then teach
where identifiers stand: the word before one is a context, and so is the word after it, whatever
the identifier looks like. In turns, contexts gain confidence from the identifiers they hold and
identifiers from their contexts; strings that no pattern knows but trusted contexts hold are
reported too. They need a digit, an at sign or an underscore to be considered.

Everything is a column expression or a join, so texts never leave Spark's own engine.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.components import written
from ledgerlake.sources.tables import parquet_scan, table_path

# Possessive quantifiers and the look-behinds find the same matches as the plain patterns, but
# read each run of characters once and need no stack for long ones.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = "0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
KINDS = ("email", "ip", "card", "phone", "context")
# Groups of digits, as in phone numbers without a plus sign.
GROUPS = r"\(?[0-9]++(?:(?:\)\x20?|[\x20.-])\(?[0-9]++)*+"
# Numbers with blanks, and any word with a digit, an at sign or an underscore, may be identifiers.
MENTION = rf"(?:{PHONE}|{GROUPS})(?=[.,;:!?)]*(?:\s|$))|(?:(?<!\S)|\G)[^\s0-9@_]*+[0-9@_]\S*+"
# Years, counts and versions have fewer letters and digits; their contexts are kept apart.
IDENTIFIER_LENGTH = 5
ROUNDS = 3
# A context needs about this many known identifiers to outweigh its doubt.
DOUBT = 2.0
CONFIDENT = 0.8
SLICE = 128
# The nearest words around a match, however far away.
WORD_BEFORE, WORD_AFTER = r"(?<!\p{L})(\p{L}++)[^\p{L}]*+$", r"^[^\p{L}]*+(\p{L}++)"
# Spans sort by start, then kind.
SPAN = "array<struct<start:int,kind:int,end:int,value:string,before:string,after:string>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out a single time."""
    return F.transform(F.array(value), use)[0]


def _starts(steps: Column) -> Column:
    """Running totals before each element of a filled array, in slices so that long ones stay cheap."""
    add = lambda part: F.aggregate(part, F.lit(0), lambda a, x: a + x)
    before = lambda part: F.transform(part, lambda _, i: add(F.slice(part, F.lit(1), i)))
    last = F.size(steps) - 1
    slices = F.transform(
        F.sequence(F.lit(0), F.floor(last / SLICE).cast("int")),
        lambda i: F.transform(F.sequence(i * SLICE, F.least(i * SLICE + SLICE - 1, last)), lambda k: steps[k]),
    )
    return _once(
        slices,
        lambda parts: F.flatten(
            F.zip_with(
                parts,
                _once(F.transform(parts, add), before),
                lambda part, start: F.transform(before(part), lambda x: x + start),
            )
        ),
    )


def matched_spans(text: Column, pattern: str, kind: int, possible: Column, keep: Callable[[Column], Column], around: bool = False) -> Column:
    """Start, kind, end and text of each match that passes ``keep``; with ``around`` also the words beside it.

    Positions count characters. They follow from the lengths of the matches and of the text
    between them.
    """
    word = lambda gap, side: F.lower(F.regexp_extract(gap, side, 1)) if around else F.lit("")
    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gaps"))

    def spans(p: Column) -> Column:
        lengths = F.zip_with(p.found, F.slice(p.gaps, F.lit(1), F.size(p.found)), lambda a, b: F.length(a) + F.length(b))

        def placed(starts: Column) -> Column:
            return F.transform(
                p.found,
                lambda value, i: F.struct(
                    (starts[i] + F.length(p.gaps[i])).alias("start"),
                    F.lit(kind).alias("kind"),
                    (starts[i] + F.length(p.gaps[i]) + F.length(value)).alias("end"),
                    value.alias("value"),
                    word(p.gaps[i], WORD_BEFORE).alias("before"),
                    word(p.gaps[i + 1], WORD_AFTER).alias("after"),
                ),
            )

        return _once(_once(lengths, _starts), placed)

    some = F.when(possible, _once(parts, lambda p: F.when(F.size(p.found) > 0, spans(p))))
    return F.filter(F.coalesce(some, F.array().cast(SPAN)), lambda s: keep(s.value))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


# Pattern and check of each kind, in the order of their numbers.
RULES: tuple[tuple[str, Callable[[Column], Column]], ...] = (
    (EMAIL, lambda value: F.lit(True)),
    (IP, lambda value: value.rlike(rf"^{BYTE}(\.{BYTE}){{3}}$")),
    (CARD, lambda value: F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))),
    (PHONE, lambda value: F.length(_digits(value)).between(9, 15)),
)


def known_identifiers(text: Column) -> Column:
    """The spans of the fixed patterns by start; matches that fail their check are left out."""
    possible = (F.contains(text, F.lit("@")), text.rlike(r"[0-9]\.[0-9]"), text.rlike("[0-9]"), F.contains(text, F.lit("+")))
    found = [matched_spans(text, pattern, k, possible[k], keep) for k, (pattern, keep) in enumerate(RULES)]
    return F.array_sort(F.concat(*found))


def is_known(value: Column) -> Column:
    """Whether a word holds something that a pattern finds."""
    return reduce(or_, (F.exists(F.regexp_extract_all(value, F.lit(p), F.lit(0)), keep) for p, keep in RULES))


def trusted_identifiers(mentions: DataFrame) -> DataFrame:
    """``context`` and ``value`` pairs that no pattern knows but that trusted contexts hold.

    ``mentions`` has ``context``, ``value`` and ``known``. A context's confidence is the mean of
    its distinct identifiers' confidence, lowered while they are few; an identifier's is the
    chance that at least one of its other contexts is right, and 1 for a known one. So no context
    gains confidence from what it lent itself.
    """
    pairs = mentions.groupBy("context", "value").agg(F.max(F.col("known").cast("double")).alias("known"))
    pairs = written(pairs.withColumn("sure", F.col("known")), "identifier-contexts")
    for _ in range(ROUNDS):
        contexts = pairs.groupBy("context").agg((F.sum("sure") / (F.count("*") + DOUBT)).alias("trust"))
        seen = written(pairs.drop("sure", "trust").join(written(contexts, "context-trust"), "context"), "trusted-contexts")
        values = seen.groupBy("value").agg(F.sum(F.log(1 - F.col("trust"))).alias("doubt"))
        others = F.least(F.col("doubt") - F.log(1 - F.col("trust")), F.lit(0.0))
        pairs = seen.join(written(values, "identifier-trust"), "value")
        pairs = written(pairs.withColumn("sure", F.greatest("known", 1 - F.exp(others))).drop("doubt"), "identifier-contexts")
    return pairs.filter((F.col("known") == 0) & (F.col("trust") >= CONFIDENT)).select("context", "value")


def personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (start, kind, end, value) of all personal data, one row per document.

    A null text counts as empty. Repeated rows and null ids stay; other columns are ignored.
    Spans found by context never overlap those of the patterns.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    short = lambda v: F.when(F.length(F.regexp_replace(v, r"[^\p{L}0-9]", "")) < IDENTIFIER_LENGTH, "short")
    found = documents.select(
        F.col(id_column).alias("doc_id"),
        known_identifiers(text).alias("known"),
        matched_spans(text, MENTION, 4, text.rlike("[0-9@_]"), lambda _: F.lit(True), around=True).alias("mentions"),
    )
    found = written(found.withColumn("row", F.monotonically_increasing_id()), "personal-data")
    mentions = (
        found.select("row", F.explode("mentions").alias("m"))
        .withColumn("value", F.rtrim("m.value", F.lit(".,;:!?)\"'")))
        .filter("value <> ''")
        .select(
            "row",
            F.col("m.start").alias("start"),
            (F.col("m.start") + F.length("value")).alias("end"),
            "value",
            F.array(*[F.concat_ws(" ", *c, short(F.col("value"))) for c in ((F.col("m.before"), F.lit("_")), (F.lit("_"), F.col("m.after")))]).alias("contexts"),
            is_known(F.col("value")).alias("known"),
        )
        .withColumn("context", F.explode("contexts"))
        .drop("contexts")
    )
    new = trusted_identifiers(mentions)
    more = (
        mentions.filter("not known")
        .join(new, ["context", "value"])
        .groupBy("row")
        .agg(F.collect_set(F.struct("start", F.lit(4).alias("kind"), "end", "value", F.lit("").alias("before"), F.lit("").alias("after"))).alias("more"))
    )
    apart = F.expr("filter(more, m -> not exists(known, k -> k.start < m.end and m.start < k.end))")
    spans = F.array_sort(F.concat("known", F.coalesce(apart, F.array().cast(SPAN))))
    return found.join(more, "row", "left").select("doc_id", spans.alias("spans"))


def find_personal_data_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the patterns' spans, and all spans."""
    found = personal_data(parquet_scan(spark, table_path(source_dir, "documents")))
    names = "array(" + ", ".join(f"'{k}'" for k in KINDS) + ")"
    joined = f"concat_ws(',', transform({{}}, s -> concat_ws(':', {names}[s.kind], s.start, s.end)))"
    counts = [f"cast(size(filter(spans, s -> s.kind = {i})) as long) as n_{k}" for i, k in enumerate(KINDS[:4])]
    ruled = joined.format("filter(spans, s -> s.kind < 4)")
    return found.selectExpr("doc_id", *counts, f"sha2({ruled}, 256) as base_sha256", f"{joined.format('spans')} as spans")

"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.tables import read_table

#: Code points before and after a span in which context words count, up to the next match of its kind.
CONTEXT_CHARS = 40

#: Spans need at least this score, unless their kind is always reported.
MIN_SCORE = 0.5


#: Spans that are compared with their neighbours in one go; a longer list would be copied too often.
PART_SPANS = 100


class Kind(NamedTuple):
    """One kind of personal data.

    ``pattern`` is written so that a search takes linear time: possessive repeats, and no
    second start inside a run that has failed as a whole (``\\G`` allows the rest of a run
    after a match). ``trigger`` is a text that every match contains. ``confirms`` tests a
    match. The score is ``score``, raised by 0.3 when ``context`` occurs nearby.

    Where the end of a span shows only by its checksum, ``pattern`` matches the beginning and
    has the longest possible rest as its first group, in a lookahead. ``whole`` then gets both
    joined and returns ``value``, the part that is the span, and ``sure``, or null. Of
    overlapping spans a sure one counts, otherwise the first.
    """

    name: str
    pattern: str
    trigger: str | None
    confirms: Callable[[Column], Column]
    score: float
    context: str
    always: bool
    whole: Callable[[Column], Column] | None = None


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Luhn's checksum: from the right, every second digit counts double, less nine if over nine."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda c: c.cast("int"))
    counted = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(counted, F.lit(0), lambda a, b: a + b) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """The checksum of an IBAN: its first four characters go last, letters count from 10 up."""
    compact = F.translate(account, " ", "")
    moved = F.concat(F.substring(compact, 5, 99), F.substring(compact, 1, 4))
    value = lambda c: F.when(c.between("0", "9"), c.cast("int")).otherwise(F.ascii(c) - 55)
    step = lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + v) % 97
    return F.aggregate(F.transform(F.split(moved, ""), value), F.lit(0), step) == 1


#: Characters of an IBAN by country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for country in countries.split()}


def iban_in(text: Column) -> Column:
    """The IBAN that ``text`` begins with, where other capitals or digits may follow; else null.

    Of the beginnings that end at a blank or the end and pass the checksum, the one with the
    length of its country is sure; if there is none, the longest counts.
    """
    groups = F.split(text, " ")
    beginnings = F.transform(groups, lambda _, i: F.array_join(F.slice(groups, F.lit(1), i + 1), " "))
    size = lambda x: F.length(F.translate(x, " ", ""))
    lengths = F.create_map(*[F.lit(x) for pair in IBAN_LENGTHS.items() for x in pair])
    sure = lambda x: F.coalesce(size(x) == F.try_element_at(lengths, F.substring(x, 1, 2)), F.lit(False))
    valid = F.filter(beginnings, lambda x: (size(x) >= 12) & passes_mod_97(x))
    return F.array_max(F.transform(valid, lambda x: F.struct(sure(x).alias("sure"), x.alias("value"))))


_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda x: F.lit(True), 0.9, "mail|contact|write", True),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".",
         lambda x: x.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"), 0.6, r"\bip\b|address|host|server", True),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", None,
         lambda x: F.length(_digits(x)).between(16, 19) & passes_luhn(_digits(x)), 0.7, "card|visa|credit|pay", True),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+",
         lambda x: F.length(_digits(x)).between(8, 15), 0.6, "phone|call|tel|mobile", True),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?=((?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?)\b)", None,
         lambda x: x.isNotNull(), 0.8, "iban|bank|account|konto", False, iban_in),
    Kind("local_phone", r"(?<![+0-9)]\x20?)\([0-9]{3}\)\x20?[0-9]{3}-[0-9]{4}\b", "(",
         lambda x: F.lit(True), 0.3, "phone|call|tel|mobile", False),
)


def _running_sums(values: Column) -> Column:
    """The sum of each value and all before it.

    Each step adds the sums that lie 1, 2, 4, ... places before, so that no list is copied once
    per value.
    """
    steps = F.sequence(F.lit(0), F.floor(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))

    def step(sums: Column, k: Column) -> Column:
        earlier = F.concat(F.array_repeat(F.lit(0), F.pow(F.lit(2), k).cast("int")), sums)
        return F.zip_with(sums, F.slice(earlier, F.lit(1), F.size(sums)), lambda x, y: x + y)

    return F.aggregate(steps, values, step)


def _located(text: Column, pattern: str) -> Column:
    """All matches in order, as an array of (start, end, value, before, after).

    ``before`` and ``after`` are the pieces of text between a match and its neighbours. Their
    lengths give the places: a match starts after all pieces and matches before it.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.split(text, pattern, -1)
    ends = _running_sums(F.zip_with(values, F.slice(pieces, F.lit(1), F.size(values)),
                                    lambda value, piece: F.length(value) + F.length(piece)))
    rows = F.arrays_zip(values.alias("value"), ends.alias("end"), F.slice(pieces, F.lit(1), F.size(values)).alias("before"),
                        F.slice(pieces, F.lit(2), F.size(values)).alias("after"))
    return F.transform(rows, lambda x: F.struct(
        (x["end"] - F.length(x["value"])).alias("start"), x["end"].alias("end"), x["value"].alias("value"),
        x["before"].alias("before"), x["after"].alias("after")))


def _completed(text: Column, kind: Kind) -> Column:
    """The spans of a kind that has ``whole``, like those of ``_located``, with ``sure``."""
    rests = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(1))
    wholes = F.zip_with(_located(text, kind.pattern), rests, lambda x, rest: F.struct(
        x.alias("match"), kind.whole(F.concat(x["value"], rest)).alias("span")))
    rest = lambda x: F.length(x["span"]["value"]) - F.length(x["match"]["value"])
    found = F.transform(F.filter(wholes, lambda x: x["span"].isNotNull()), lambda x: F.struct(
        x["match"]["start"].alias("start"), (x["match"]["end"] + rest(x)).alias("end"), x["span"]["value"].alias("value"),
        x["match"]["before"].alias("before"), F.substring(x["match"]["after"], rest(x) + 1, F.lit(CONTEXT_CHARS)).alias("after"),
        x["span"]["sure"].alias("sure")))

    def step(kept: Column, x: Column) -> Column:
        last = F.try_element_at(kept, F.lit(-1))
        return (
            F.when(F.coalesce(last["end"] <= x["start"], F.lit(True)), F.concat(kept, F.array(x)))
            .when(x["sure"] & ~last["sure"], F.concat(F.slice(kept, F.lit(1), F.size(kept) - 1), F.array(x)))
            .otherwise(kept))

    def next_part(parts: Column, spans: Column, i: Column) -> Column:
        # A part begins with the last span of the one before it, or with what takes its place.
        begin = F.slice(F.element_at(parts, -1), -1, 1)
        return F.concat(parts, F.array(F.aggregate(F.slice(spans, i * PART_SPANS + 1, PART_SPANS), begin, step)))

    def joined(parts: Column) -> Column:
        without_last = lambda x: F.slice(x, F.lit(1), F.greatest(F.size(x) - 1, F.lit(0)))
        return F.flatten(F.transform(parts, lambda x, i: F.when(i == F.size(parts) - 1, x).otherwise(without_last(x))))

    def kept(spans: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.greatest(F.size(spans) - 1, F.lit(0)) / PART_SPANS).cast("int"))
        return F.aggregate(numbers, F.array(F.slice(spans, 1, 0)), lambda parts, i: next_part(parts, spans, i), joined)

    # As the one element of an array, the spans are computed once, however often they are used.
    return F.element_at(F.transform(F.array(found), kept), 1)


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind with their score."""
    nearby = lambda x: F.lower(F.concat_ws(" ",
        F.right(x["before"], F.lit(CONTEXT_CHARS)), F.substring(x["after"], 1, CONTEXT_CHARS)))
    located = _completed(text, kind) if kind.whole else _located(text, kind.pattern)
    confirmed = F.filter(located, lambda x: kind.confirms(x["value"]))
    scored = F.transform(confirmed, lambda x: F.struct(
        F.lit(kind.name).alias("kind"), x["start"].alias("start"), x["end"].alias("end"),
        (F.lit(kind.score) + F.when(nearby(x).rlike(kind.context), 0.3).otherwise(0.0)).alias("score")))
    kept = scored if kind.always else F.filter(scored, lambda x: x["score"] >= MIN_SCORE)
    possible = text.rlike(kind.pattern)
    if kind.trigger:
        possible = text.contains(kind.trigger) & possible
    return F.when(possible, kept).otherwise(F.expr("CAST(array() AS array<struct<kind:string,start:int,end:int,score:double>>)"))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def find_personal_data(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find personal data in every text.

    Returns one row per input row: the id, the numbers ``n_email``, ``n_ip``, ``n_card`` and
    ``n_phone``, ``base_sha256`` (digest of the list of those four kinds), ``spans`` (the list
    of all kinds) and ``findings`` (kind, start, end and score of every span). A list is
    ordered by kind, then by start; places count code points from 0, the end excluded. Spans
    of different kinds may overlap. A null text has no spans. Each text is searched as a
    whole by built-in functions, without a shuffle.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(id), whole.alias("text")).select(
        id, *[_spans(F.col("text"), kind).alias(kind.name) for kind in KINDS])
    base = [kind.name for kind in KINDS if kind.always]
    return rows.select(
        id, *[F.size(name).cast("long").alias(f"n_{name}") for name in base],
        F.sha2(_listed(F.concat(*base)), 256).alias("base_sha256"),
        _listed(F.concat(*[kind.name for kind in KINDS])).alias("spans"),
        F.concat(*[kind.name for kind in KINDS]).alias("findings"))


def personal_data_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find the personal data in all documents."""
    return find_personal_data(read_table(spark, folder, "documents"))

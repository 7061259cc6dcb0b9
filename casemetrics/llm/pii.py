"""Personal data in texts: patterns propose spans, checks confirm them, context adjusts the score.

Everything is one column expression per text, so a scan needs no shuffle.
Positions are code points, the end is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemetrics.llm.common import read

LOCAL = r"[A-Za-z0-9._%+-]"
# Characters of an account number by country, spaces not counted.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC",
    33: "RU",
}
ACCOUNT = "|".join(f"(?:{names.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, names in ACCOUNT_LENGTHS.items())
# Possessive repeats and starts only at the beginning of a run keep long runs linear;
# they match what the plain patterns match, as no run can match from its middle.
PATTERNS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{ACCOUNT})(?![A-Za-z0-9])",
    "secret": r"(?i)(?<![a-z0-9])(?:password|passwd|token|secret|api_?key)\s{0,3}[=:]\s{0,3}[\"']?[a-z0-9+/_.-]{12,}+[\"']?",
}
BASE_KINDS = ("email", "ip", "card", "phone")
# Score without context, and words nearby that make the kind likelier.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.8, "secret": 0.8}
CONTEXT = {
    "email": "mail|contact|kontakt|correo", "ip": r"\bip\b|address|server|host", "card": "card|visa|credit|karte|carte|tarjeta",
    "phone": "phone|call|tel|fax|mobil", "iban": "iban|bank|account|konto|compte|cuenta", "secret": "login|auth|credential|user",
}
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.1
BLOCK = 64


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each item of a long array, ``combine`` over all items before it, starting at 0.

    Whole blocks are combined first, so no item goes over everything before it.
    """
    def over(items):
        return F.aggregate(items, F.lit(0).cast("long"), lambda a, b: combine(a, b))

    def spread(items, before):
        return F.transform(items, lambda _, i: combine(
            F.element_at(before, F.floor(i / BLOCK).cast("int") + 1), over(F.slice(items, i - i % BLOCK + 1, i % BLOCK))))

    blocks = lambda items: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int")), lambda b: over(F.slice(items, b * BLOCK + 1, BLOCK)))
    return let(values, lambda items: let(blocks(items), lambda b: let(
        F.transform(b, lambda _, i: over(F.slice(b, F.lit(1), i))), lambda before: spread(items, before))))


def digit_sum_valid(digits: Column) -> Column:
    """Luhn: every second digit from the right doubled, digit sums divisible by ten."""
    def term(i):
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        return F.when((F.length(digits) - i) % 2 == 1, 2 * digit - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + term(i)) % 10 == 0


def account_valid(account: Column) -> Column:
    """Mod-97: first four characters moved to the end, letters as 10 to 35, remainder 1."""
    def add(rest, char):
        return F.when(char >= "A", rest * 100 + F.ascii(char) - 55).otherwise(rest * 10 + char.cast("int")) % 97

    moved = F.concat(F.substring(account, 5, 100), F.substring(account, 1, 4))
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(add(rest, c))) == 1


def valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        part = lambda p: F.ltrim(p, F.lit("0"))
        return F.forall(F.split(match, r"\."), lambda p: (F.length(part(p)) < 3) | ((F.length(part(p)) == 3) & (part(p) <= "255")))
    if kind == "card":
        return let(digits, lambda d: F.when(F.length(d).between(12, 19), digit_sum_valid(d)).otherwise(False))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return account_valid(F.replace(match, F.lit(" "), F.lit("")))
    if kind == "secret":
        return F.length(digits) > 0
    return F.lit(True)


def kind_spans(text: Column, kind: str) -> Column:
    """All confirmed spans of one kind, in order of their start."""
    pattern, place = F.lit(PATTERNS[kind]), list(PATTERNS).index(kind)

    def located(matches, gaps):
        steps = F.zip_with(F.slice(gaps, F.lit(1), F.size(matches)), matches, lambda g, m: (F.length(g) + F.length(m)).cast("long"))

        def span(match, i, before):
            start = F.element_at(before, i + 1) + F.length(F.element_at(gaps, i + 1))
            near = F.concat_ws(" ", F.right(F.element_at(gaps, i + 1), F.lit(CONTEXT_CHARS)), F.left(F.element_at(gaps, i + 2), F.lit(CONTEXT_CHARS)))
            bonus = F.when(near.rlike(f"(?i)(?:{CONTEXT[kind]})"), CONTEXT_BONUS).otherwise(0.0)
            return F.when(valid(kind, match), F.struct(
                start.alias("start"), F.lit(place).alias("place"), (start + F.length(match)).alias("end"),
                F.lit(kind).alias("kind"), (F.lit(SCORES[kind]) + bonus).alias("score")))

        return let(running(steps, lambda a, b: a + b), lambda before: F.transform(matches, lambda m, i: span(m, i, before)))

    kind_type = "array<struct<start:bigint,place:int,end:bigint,kind:string,score:double>>"
    found = let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda matches: F.when(
        F.size(matches) > 0, let(F.split(text, pattern, -1), lambda gaps: located(matches, gaps))).otherwise(F.array().cast(kind_type)))
    return F.filter(found, lambda s: s.isNotNull())


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans`` to ``docs``: structs of ``start, place, end, kind, score`` in order.

    A null text is read as empty and has no spans.  Matches that fail their check are
    dropped without another try inside them.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("spans", F.array_sort(F.concat(*(kind_spans(text, k) for k in PATTERNS))))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span, or run of overlapping spans, replaced by the first one's kind, as in ``[EMAIL]``."""
    def piece(span, covered):
        gap = F.substring(text, (covered + 1).cast("int"), (span["start"] - covered).cast("int"))
        return F.when(span["start"] >= covered, F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise("")

    ends = F.transform(spans, lambda s: s["end"])
    pieces = let(running(ends, F.greatest), lambda covered: F.transform(spans, lambda s, i: piece(s, F.element_at(covered, i + 1))))
    rest = F.substring(text, (F.array_max(ends) + 1).cast("int"), F.length(text))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(pieces, ""), rest)).otherwise(text)


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: numbers of spans by kind, a digest of the basic kinds' spans, and all spans."""
    found = find_personal_data(read(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "spans")
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    basic = F.filter("spans", lambda s: s["place"] < len(BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(listed(basic), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

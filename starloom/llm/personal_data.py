"""Find and mask personal data and secrets in texts, with Spark's own functions only.

Patterns propose spans, validators (digit counts, number ranges, Luhn, mod 97) confirm them, and
words shortly before a span adjust its score. The first four kinds are reported whenever their
validator agrees; the others also need a score of at least ``LEAST_SCORE``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_SCORE = 0.5
#: Characters before a span in which context words count.
CONTEXT = 32
SPAN = "struct<start:int,order:int,end:int,kind:string,score:double>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _byte_parts(value: Column) -> Column:
    return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")


def _card(value: Column) -> Column:
    digits = _digits(value)
    return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)


def _iban(value: Column) -> Column:
    """Whether letters as numbers (A = 10), first four characters last, leave 1 modulo 97."""
    plain = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4))
    number = F.aggregate(F.split(turned, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).when(
        c <= "9", (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97))
    return F.length(plain).between(15, 34) & (number == 1)


#: Length of an international bank account number by country.
IBAN_LENGTHS = """
AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 ES24 FI18 FK18
FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21
LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24
SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30
""".split()


def _iban_pattern() -> str:
    """A number of its country's length, so that capitals after it don't belong to it."""
    by_length: dict[int, list[str]] = {}
    for entry in IBAN_LENGTHS:
        by_length.setdefault(int(entry[2:]), []).append(entry[:2])
    numbers = "|".join(f"(?:{'|'.join(c)})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, c in sorted(by_length.items()))
    return f"(?<![A-Za-z0-9])(?:{numbers})(?![A-Za-z0-9])"


@dataclass(frozen=True)
class Kind:
    """A pattern with its validator; ``hint`` is a cheap test that a text can match at all."""

    name: str
    pattern: str
    hint: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    always: bool = True


# Possessive quantifiers and the look-behind keep the search linear on long runs of one kind of
# character. \G lets a match begin right after the one before.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda v: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "[0-9]", _byte_parts, 0.6, "ip|host|server|address"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", "[0-9]{2}|[0-9][ -][0-9]", _card, 0.7, "card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", lambda v: F.length(_digits(v)).between(9, 15), 0.7,
         "call|phone|tel|mobile|fax"),
    Kind("iban", _iban_pattern(), "[A-Z]{2}[0-9]{2}", _iban, 0.8,
         "iban|account|bank|konto", always=False),
    Kind("secret", r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}+", "[A-Za-z0-9_-]{24}",
         lambda v: v.rlike("[0-9]") & v.rlike("[A-Za-z]"), 0.3, "token|secret|passw|api.?key|credential", always=False),
)
#: What a context word adds to a score.
CONTEXT_SCORE = 0.25


def _spans(text: Column, order: int, kind: Kind) -> Column:
    """Valid spans of one kind; positions follow from the lengths of matches and of what lies between."""
    between = F.split(text, kind.pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["skip"])
        end = start + F.coalesce(F.length(pair["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(pair["valid"], F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    pairs = F.zip_with(between, matches, lambda skip, value: F.struct(
        skip.alias("skip"), value.alias("value"), F.coalesce(value.isNotNull() & kind.valid(value), F.lit(False)).alias("valid")))
    found = F.aggregate(pairs, zero, step, lambda state: state["spans"])

    def scored(span: Column) -> Column:
        begin = F.greatest(span["start"] - CONTEXT, F.lit(0))
        near = F.substring(text, begin + 1, span["start"] - begin).rlike(f"(?i){kind.context}")
        score = F.least(F.lit(1.0), F.lit(kind.score) + F.when(near, F.lit(CONTEXT_SCORE)).otherwise(F.lit(0.0)))
        return F.struct(span["start"].alias("start"), F.lit(order).alias("order"), span["end"].alias("end"),
                        F.lit(kind.name).alias("kind"), score.alias("score"))

    spans = F.transform(found, scored)
    if not kind.always:
        spans = F.filter(spans, lambda span: span["score"] >= LEAST_SCORE)
    return F.when(text.rlike(kind.hint), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def find_personal_data(docs: DataFrame, text_column: str = "text", spans_column: str = "personal_data") -> DataFrame:
    """All columns of ``docs`` and an array of spans: ``start`` and ``end`` (code points, end exclusive),
    ``kind``, its ``order`` in ``KINDS`` and ``score``, sorted by start and order.

    Spans of one kind don't overlap; those of several kinds may. A null or empty text has none. A
    column that already has the spans' name is replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.withColumn(spans_column, F.array_sort(F.concat(*(_spans(text, k, kind) for k, kind in enumerate(KINDS)))))


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets, such as ``[email]``.

    Overlapping spans become one, named by the first. Texts without personal data stay as they are.
    """
    spans = "personal data of the text"
    found = find_personal_data(docs, text_column, spans)
    text, marks = F.col(text_column), F.col(f"`{spans}`")
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        piece = F.array(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.concat(F.lit("["), span["kind"], F.lit("]")))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= state["at"], F.concat(state["parts"], piece)).otherwise(state["parts"]).alias("parts"))

    masked = F.aggregate(marks, zero, step, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text))))
    return found.withColumn(text_column, F.when(F.size(marks) > 0, masked).otherwise(text)).drop(spans)

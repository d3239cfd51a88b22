"""Spans of personal data in whole texts, with built-in SQL functions only.

Regular expressions propose spans, checksums (Luhn for cards, mod 97 for bank accounts) confirm them, and words close
by raise the score of kinds that digits alone cannot prove. Patterns are possessive, so long runs of letters or digits
are read once and never retried.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])"
NATIONAL_PHONE = r"(?<![0-9+().-])(?<![0-9]\x20)\(?[0-9][\x20().0-9-]{5,18}[0-9](?![0-9])"

# Words that make a number a bank account or a telephone number.
ACCOUNT_WORDS = r"(?i)\b(iban|account|bank|konto|compte|cuenta)\b"
PHONE_WORDS = r"(?i)\b(phone|telephone|tel|mobile|cell|fax|telefon|téléphone|teléfono)\b"

# A proposed span counts from this score on.
THRESHOLD = 0.6
CONTEXT_CHARACTERS = 30

_SPANS = "array<struct<start: int, end: int, match: string>>"


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their code-point positions, end exclusive.

    What stands between the matches gives their places: splitting uses the same search as extracting.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"))
    start = F.struct(F.lit(0).alias("end"), F.array().cast(_SPANS).alias("spans"))

    def place(so_far: Column, pair: Column) -> Column:
        first = so_far["end"] + F.length(pair["gap"])
        end = first + F.length(pair["match"])
        span = F.struct(first.alias("start"), end.alias("end"), pair["match"].alias("match"))
        return F.struct(end.alias("end"), F.concat(so_far["spans"], F.array(span)).alias("spans"))

    followed = F.filter(pairs, lambda pair: pair["match"].isNotNull())
    spans = F.aggregate(followed, start, place, lambda x: x["spans"])
    return F.when(F.rlike(text, F.lit(pattern)), spans).otherwise(F.array().cast(_SPANS))


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """The check digit of a string of digits is right."""
    doubled = F.transform(
        F.split(F.reverse(number), ""), lambda d, k: d.cast("int") * (1 + k % 2) - F.when((k % 2 == 1) & (d >= "5"), 9).otherwise(0)
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def mod_97(account: Column) -> Column:
    """The check digits of an international bank account number are right."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), "")

    def step(rest: Column, c: Column) -> Column:
        value = F.when(c >= "A", F.ascii(c) - 55).otherwise(c.cast("int"))
        return (rest * F.when(c >= "A", 100).otherwise(10) + value) % 97

    return F.aggregate(turned, F.lit(0), step) == 1


def _near(text: Column, span: Column, words: str) -> Column:
    first = F.greatest(span["start"] - CONTEXT_CHARACTERS, F.lit(0))
    around = F.substr(text, first + 1, span["end"] - first + CONTEXT_CHARACTERS)
    return F.rlike(around, F.lit(words))


def _byte(part: Column) -> Column:
    return F.length(F.ltrim(part, F.lit("0"))).between(0, 3) & (F.coalesce(F.substr(part, F.lit(-3)).cast("int"), F.lit(0)) <= 255)


def personal_spans(text: Column) -> dict[str, Column]:
    """For each kind its confirmed spans (``start``, ``end``, ``match``) in a text that is not null.

    ``email``, ``ip``, ``card`` and ``phone`` are proven by their form; ``iban`` and ``national_phone`` need a score of
    ``THRESHOLD`` from form, checksum and the words around them.
    """

    def n_digits(span: Column) -> Column:
        return F.length(digits(span["match"]))

    def score(form: float, *more: tuple[Column, float]) -> Column:
        return reduce(lambda total, part: total + F.when(part[0], part[1]).otherwise(0.0), more, F.lit(form))

    return {
        "email": matches(text, EMAIL),
        "ip": F.filter(matches(text, IP), lambda s: F.forall(F.split(s["match"], r"\."), _byte)),
        "card": F.filter(matches(text, CARD), lambda s: n_digits(s).between(16, 19) & luhn(digits(s["match"]))),
        "phone": F.filter(matches(text, PHONE), lambda s: n_digits(s).between(8, 15)),
        "iban": F.filter(
            matches(text, IBAN),
            lambda s: score(0.1, (mod_97(s["match"]), 0.6), (_near(text, s, ACCOUNT_WORDS), 0.2)) >= THRESHOLD,
        ),
        "national_phone": F.filter(
            matches(text, NATIONAL_PHONE),
            lambda s: score(0.2, (n_digits(s).between(7, 12), 0.2), (_near(text, s, PHONE_WORDS), 0.3)) >= THRESHOLD,
        ),
    }


BASE_KINDS = ("email", "ip", "card", "phone")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` of every row of ``docs`` with one column of spans for each kind; null text counts as empty."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.select("doc_id", *[spans.alias(kind) for kind, spans in personal_spans(F.col("text")).items()])


def joined(kinds: tuple[str, ...]) -> Column:
    """Spans as ``kind:start:end``, by kind in the given order, then by start, joined by commas."""

    def named(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return F.concat_ws(",", F.concat(*map(named, kinds)))

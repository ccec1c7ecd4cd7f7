"""Find personal data: patterns propose spans, checksums confirm them, words nearby adjust the score.

Everything runs in Spark's own functions. A text is cut at a pattern's matches;
the lengths of the pieces and the matches give every span's place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.tables import read

#: The countries whose account numbers (IBAN) have so many characters.
ACCOUNT_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def account_pattern() -> str:
    """Account numbers of their country's length, written as one word or in groups of four."""
    rest = lambda n: rf"(?:\x20?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (rf"\x20?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
    kinds = "|".join(f"(?:{names.replace(' ', '|')})[0-9]{{2}}{rest(n)}" for n, names in ACCOUNT_COUNTRIES.items())
    return f"(?<![A-Za-z0-9])(?:{kinds})(?![A-Za-z0-9])"


#: Kinds in the order in which spans with the same start are listed. Possessive quantifiers and the look-behinds
#: keep the search linear in texts of long unbroken runs; the matches are those of the plain patterns.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": account_pattern(),
    "ssn": r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])",
}
#: A text without these characters can't match.
NEEDED = {"email": "@", "phone": "+"}
BASE = ("email", "ip", "card", "phone")
#: Words that speak for a kind when they stand close before it.
CONTEXT = {
    "email": r"e-?mail|contact|write to|@",
    "ip": r"\bip\b|address|host|server",
    "card": r"card|visa|master|credit|debit|payment",
    "phone": r"phone|call|tel|mobile|fax",
    "iban": r"iban|account|bank|konto|compte|cuenta",
    "ssn": r"ssn|social|security|tax",
}
CONTEXT_CHARS = 40
BLOCK_CHARS = 1000
#: Score of a confirmed span of each kind without context; context adds CONTEXT_SCORE. Kinds with a checksum or an
#: unmistakable form stand alone, a social security number needs its context.
SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "ssn": 0.3}
CONTEXT_SCORE = 0.1
SSN_CONTEXT_SCORE = 0.5
LEAST_SCORE = 0.5


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)])
    digit = lambda i: F.substring(digits, i, F.lit(1)).cast("int")
    value = lambda i: F.when((F.length(digits) - i) % 2 == 1, F.get(doubled, digit(i))).otherwise(digit(i))
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def mod97(iban: Column) -> Column:
    """Whether an account number passes its checksum: rotated by four and read as digits it leaves 1 modulo 97."""
    turned = F.concat(F.substring(iban, F.lit(5), F.length(iban)), F.substring(iban, 1, 4))
    code = lambda c: F.when(c.between("0", "9"), c.cast("int")).otherwise(F.ascii(c) - 55)
    step = lambda rest, c: F.when(c.between("0", "9"), rest * 10 + code(c)).otherwise(rest * 100 + code(c)) % 97
    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


def confirmed(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, r"[^0-9]", "")
    if kind == "ip":
        # Leading zeros don't count; a part of more than three other digits is over 255.
        part = lambda p: F.regexp_replace(p, "^0+", "")
        return F.forall(F.split(match, r"\."), lambda p: (F.length(part(p)) <= 3) & (F.coalesce(part(p).try_cast("int"), F.lit(0)) <= 255))
    if kind == "card":
        return F.length(digits).between(12, 19) & luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        plain = F.replace(match, F.lit(" "), F.lit(""))
        return mod97(plain)
    if kind == "ssn":
        return ~match.rlike(r"^(000|666|9)|-00-|-0000$")
    return F.lit(True)


def _spans(kind: str) -> Column:
    """Start, end and text of every match of a kind in the column ``text``."""
    pattern = PATTERNS[kind]
    matches = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    return F.when(F.contains("text", F.lit(NEEDED[kind])), matches).otherwise(F.array().cast("array<string>")) if kind in NEEDED else matches


def _placed(kind: str) -> Column:
    """The matches with their places, from the lengths of the pieces between them."""
    matches, pieces = F.col(f"_{kind}"), F.split("text", PATTERNS[kind], -1)
    steps = F.zip_with(F.slice(pieces, F.lit(1), F.size(matches)), matches, lambda gap, match: F.length(gap) + F.length(match))
    placed = F.zip_with(matches, running_sums(steps, F.size(matches)), lambda match, end: F.struct(
        (end - F.length(match)).alias("start"), end.alias("end"), match.alias("match")))
    return F.when(F.size(matches) > 0, placed).otherwise(F.array().cast("array<struct<start int, end int, match string>>"))


def running_sums(numbers: Column, size: Column) -> Column:
    """The sum of each number of an array and all before it.

    Each pass adds the sum that ends 1, 2, 4, ... places before, so an array
    of n numbers takes log(n) passes and none grows a result entry by entry.
    """
    strides = F.filter(F.array(*[F.lit(2**i) for i in range(31)]), lambda stride: stride < size)
    return F.aggregate(strides, numbers, lambda sums, stride: F.transform(
        sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))))


def _before(start: Column) -> Column:
    """The CONTEXT_CHARS characters before a place, taken from the blocks that hold them and not from the whole text."""
    first = F.greatest(F.lit(0), start - CONTEXT_CHARS)
    block = F.floor(first / BLOCK_CHARS).cast("int")
    around = F.concat(F.get("_blocks", block), F.coalesce(F.get("_blocks", block + 1), F.lit("")))
    return F.substring(around, first - block * BLOCK_CHARS + 1, start - first)


def personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every text: doc_id and ``found``, the spans by start.

    Each span has kind, start, end (in characters, end exclusive) and a score
    between 0 and 1. Spans of the kinds in BASE are all kept, whatever their
    score; others need a score of LEAST_SCORE. Spans of different kinds may
    overlap. Null and empty texts have none.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    rows = rows.select("*", blocks.alias("_blocks"), *[_spans(kind).alias(f"_{kind}") for kind in PATTERNS])
    rows = rows.select("doc_id", "_blocks", *[_placed(kind).alias(f"_{kind}") for kind in PATTERNS])

    def scored(rank: int, kind: str) -> Column:
        def span(x: Column) -> Column:
            near = F.lower(_before(x["start"])).rlike(CONTEXT[kind])
            more = SSN_CONTEXT_SCORE if kind == "ssn" else CONTEXT_SCORE
            return F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"), F.lit(kind).alias("kind"),
                            (F.lit(SCORE[kind]) + F.when(near, more).otherwise(0.0)).alias("score"))
        found = F.transform(F.filter(F.col(f"_{kind}"), lambda x: confirmed(kind, x["match"])), span)
        return found if kind in BASE else F.filter(found, lambda x: x["score"] >= LEAST_SCORE)

    found = F.sort_array(F.concat(*[scored(i, kind) for i, kind in enumerate(PATTERNS)]))
    return rows.select("doc_id", F.transform(found, lambda x: F.struct(
        x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["score"].alias("score"))).alias("found"))


def listed(found: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts by kind, all spans, and a digest of those of the base kinds."""
    found = personal_data(read(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda x: x["kind"].isin(*BASE))
    return found.select("doc_id", *[count(kind) for kind in PATTERNS], F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"), "found")

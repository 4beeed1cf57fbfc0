"""Personal data in texts: found, scored and masked with built-in expressions only.

Patterns propose spans.  Checks confirm them: the Luhn sum for payment cards, the
remainder by 97 for bank accounts, the range of address parts, the number of digits
of phones.  Words shortly before a span raise its score; kinds whose pattern alone is
weak (bank accounts written loosely, phone numbers without a country code) count only
with a sufficient score.

The four firm kinds (email, ip, card, phone) are reported wherever pattern and check
agree.  Positions count code points from 0, the end excluded.

Defined results: null and empty texts hold no spans; a column named like an output
column is replaced; repeated rows each get their own result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floeflow.llm.common import beside_text, table

SPAN = "array<struct<kind:string,start:bigint,end:bigint,score:double>>"
#: Characters before a span in which context words count, and what they add.
CONTEXT_CHARS, CONTEXT_WEIGHT = 40, 0.3
#: Spans of the weak kinds need this score.
MIN_SCORE = 0.6


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: proposing pattern, score without context, context words.

    The patterns start only where a run of their characters starts and never give back
    what they took, so a text is scanned in time proportional to its length.
    ``needs`` is a cheaper pattern that stands in every match."""

    name: str
    pattern: str
    needs: str
    score: float
    context: str


#: Characters of a bank account number, without spaces, by the country that leads it.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Account numbers of their country's length, so that words after one stay outside;
    those of other countries go on as far as their characters do, or up to a known start."""
    known = [rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}" for n, codes in ACCOUNT_LENGTHS.items()]
    start = rf"(?:{'|'.join(ACCOUNT_LENGTHS.values()).replace(' ', '|')})[0-9]{{2}}"
    other = rf"(?!{start})[A-Z]{{2}}[0-9]{{2}}(?:(?! {start}) ?[A-Z0-9]){{11,30}}+"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


MAIL_CHARS = "A-Za-z0-9._%+-"
FIRM = (
    Kind("email", rf"(?:\G|(?<![{MAIL_CHARS}]))[{MAIL_CHARS}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", 0.9, "mail|contact|write"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", 0.7, r"\bip\b|address|host|server"),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])", "[0-9][ -]?[0-9]", 0.7, "card|visa|payment|credit"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", 0.7, "phone|call|tel|mobile|fax"),
)
WEAK = (
    Kind("account", _account_pattern(), "[A-Z]{2}[0-9]{2}", 0.7, "iban|account|bank|konto"),
    Kind("local_phone", r"(?<![0-9+] ?)\(?[0-9]{3}\)?[ -][0-9]{3}[ -][0-9]{4}(?![0-9])", "[0-9]{3}", 0.4, "phone|call|tel|mobile|fax"),
)
ADDRESS_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _mod97(account: Column) -> Column:
    """Remainder by 97 of an account number with its first four characters moved to
    the end and letters read as 10 to 35."""
    plain = F.regexp_replace(account, " ", "")
    moved = F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        letter = char >= "A"
        value = F.ascii(char) - F.when(letter, 55).otherwise(48)
        return ((rest * F.when(letter, 100).otherwise(10) + value) % 97).cast("int")

    return F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), add)


def _confirmed(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{ADDRESS_PART}(?:\.{ADDRESS_PART}){{3}}$")
    if kind == "card":
        return F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "account":
        return _mod97(match) == 1
    return match.isNotNull()


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind, by start."""
    pattern = F.lit(kind.pattern)
    parts = F.zip_with(
        F.split(text, kind.pattern, -1),
        F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda gap, match: F.struct(F.length(gap).cast("long").alias("gap"), match.alias("match")),
    )

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.length(part["match"])
        before = F.lower(F.substring(text, F.greatest(start - CONTEXT_CHARS, F.lit(0)).cast("int") + 1, F.least(start, F.lit(CONTEXT_CHARS)).cast("int")))
        score = F.lit(kind.score) + F.when(before.rlike(kind.context), CONTEXT_WEIGHT).otherwise(0.0)
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), F.least(score, F.lit(1.0)).alias("score"))
        return F.struct(
            end.alias("at"),
            F.when(_confirmed(kind.name, part["match"]), F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"),
        )

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPAN).alias("found"))
    found = F.aggregate(parts, start, step, lambda state: state["found"])
    return F.when(text.rlike(kind.needs) & text.rlike(kind.pattern), found).otherwise(F.array().cast(SPAN))


def find(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``firm_spans`` (email, ip, card, phone, in this order, each by
    start) and ``spans``, which adds the weak kinds where they pass ``MIN_SCORE`` and
    touch no firm span."""
    text = F.coalesce(F.col("__text"), F.lit(""))
    source = beside_text(docs, text_col, ["firm_spans", "spans"])
    found = source.select(
        *[F.col(f"`{c}`") for c in source.columns[:-1]],
        F.concat(*[_spans(text, k) for k in FIRM]).alias("firm_spans"),
        F.concat(*[_spans(text, k) for k in WEAK]).alias("__weak"),
    )
    apart = lambda span: ~F.exists("firm_spans", lambda f: (f["start"] < span["end"]) & (span["start"] < f["end"]))
    added = F.filter("__weak", lambda s: (s["score"] >= MIN_SCORE) & apart(s))
    return found.withColumn("spans", F.concat("firm_spans", added)).drop("__weak")


def mask(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of its texts replaced by its kind in brackets; spans
    that overlap become one, named by the first."""
    names = ["text" if c == text_col else f"kept_{i}" for i, c in enumerate(docs.columns)]
    found = find(docs.toDF(*names)).withColumn("__sorted", F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))))
    text = F.col("text")
    whole = F.length(text).cast("int")

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"].cast("int") + 1, F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        fresh = span["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(state["parts"], F.array(between, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))))).otherwise(state["parts"]).alias("parts"),
        )

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    end = lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"].cast("int") + 1, whole))
    masked = F.when(F.size("__sorted") > 0, F.aggregate("__sorted", start, step, end)).otherwise(text)
    return found.withColumn("text", masked).select(*[F.col(n).alias(c) for n, c in zip(names, docs.columns)])


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find(table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    count = lambda k: F.size(F.filter("firm_spans", lambda s: s["kind"] == k.name)).cast("long").alias(f"n_{k.name}")
    return found.select(
        "doc_id",
        *[count(k) for k in FIRM],
        F.sha2(_written(F.col("firm_spans")).cast("binary"), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
    )

"""Pseudonyms that keep the format of personal numbers, dates and addresses.

A keyed Feistel network permutes the values of each format, so equal values
get equal pseudonyms in every document and different ones stay different.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstar.llm.feistel import mix, permute, secret_hash
from parcelstar.llm.spans import replace_each

_EDGE, _END = r"(?<![\w.+-])", r"(?![\w-]|[.]\d)"
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:[.][A-Za-z0-9-]+)++"  # possessive, as Java's matcher calls itself for each repeat of other groups
IPV4 = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)[.]){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)"
PHONE = r"(?:[+]?1[ .-]?)?(?:[(]\d{3}[)][ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}|[+]\d{1,3}(?:[ .-]?\d{2,4}){2,4}"
SOCIAL = r"\d{3}-\d{2}-\d{4}"
DATE = r"\d{4}-\d{2}-\d{2}|\d{2}[./]\d{2}[./]\d{4}"
CARD = r"\d(?:[ -]?\d){12,18}"
ANY = rf"{_EDGE}(?:{EMAIL}|(?:{IPV4}|{DATE}|{SOCIAL}|{PHONE}|{CARD}){_END})"

FIRST_DAY, DAYS = "1900-01-01", 73049  # to the end of 2099
#: Steps to a day that its month has. 3 days in 100 aren't, so more are needed with a chance below 1e-17.
DATE_STEPS = 12


def _digits(s: Column) -> Column:
    return F.regexp_replace(s, r"\D", "")


def permute_digits(digits: Column, key: Column) -> Column:
    """A permutation of the strings of as many digits (2 to 18) as ``digits`` has."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    both = mix(F.left(digits, half).cast("long"), F.right(digits, rest).cast("long"), power(half), power(rest), key, secret_hash)
    return F.concat(F.lpad(both["a"].cast("string"), half, "0"), F.lpad(both["b"].cast("string"), rest, "0"))


def _luhn_sum(digits: Column) -> Column:
    """The Luhn sum of ``digits`` with the last one undoubled."""
    values = F.transform(F.reverse(F.split(digits, "")), lambda d, i: F.when(i % 2 == 1, d.cast("int") * 2).otherwise(d.cast("int")))
    return F.aggregate(values, F.lit(0), lambda total, v: total + F.when(v > 9, v - 9).otherwise(v))


def fill(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced by ``digits``, in order."""
    at = lambda i: F.length(_digits(F.substring(template, F.lit(1), i + 1)))
    return F.array_join(F.transform(F.split(template, ""), lambda c, i: F.when(
        c.rlike(r"^\d$"), F.substring(digits, at(i), F.lit(1))).otherwise(c)), "")


def _card(s: Column, key: Column) -> Column:
    digits = _digits(s)
    body = permute_digits(F.left(digits, F.length(digits) - 1), key)
    check = F.pmod(10 - F.pmod(_luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)), F.lit(10))
    return F.when(_luhn_sum(digits) % 10 == 0, fill(s, F.concat(body, check.cast("string"))))


def _date(s: Column, key: Column) -> Column:
    """Dates with dashes or dots are moved as days, so both spellings of a day stay linked.

    With slashes, either number can be the day. If one is above 12, it is, and the pair is moved among
    such days; others are moved among themselves, so different dates never meet.
    """
    new = None
    for pattern in ("yyyy-MM-dd", "dd.MM.yyyy"):
        shape = "^" + "".join(r"\d" if c.isalpha() else f"[{c}]" for c in pattern) + "$"
        day = F.when(s.rlike(shape), F.to_date(F.try_to_timestamp(s, F.lit(pattern))))
        number = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
        moved = F.date_add(F.lit(FIRST_DAY).cast("date"), permute(number, DAYS, key, secret_hash).cast("int"))
        text = F.when(number.between(0, DAYS - 1), F.date_format(moved, pattern))
        new = text if new is None else F.coalesce(new, text)
    slashed = s.rlike(r"^\d\d/\d\d/(?:19|20)\d\d$")
    a, b, year = (F.when(slashed, F.substring(s, at, n).cast("int")) for at, n in ((1, 2), (4, 2), (7, 4)))
    return F.coalesce(new, _slashed(a, b, year, key))


def _written(a: Column, b: Column, year: Column) -> Column:
    return F.concat_ws("/", F.lpad(a.cast("string"), 2, "0"), F.lpad(b.cast("string"), 2, "0"), year.cast("string"))


def _slashed(a: Column, b: Column, year: Column, key: Column) -> Column:
    either = F.when(a.between(1, 12) & b.between(1, 12), permute((year - 1900) * 144 + (a - 1) * 12 + b - 1, 200 * 144, key, secret_hash))
    low = F.transform(F.filter(F.array(either), lambda x: x.isNotNull()),
                      lambda x: _written(F.floor(x % 144 / 12) + 1, x % 12 + 1, F.floor(x / 144) + 1900))
    # Days 13 to 31 of twelve months; a step that ends on a day that its month lacks is followed by another.
    day, month = F.greatest(a, b), F.least(a, b)
    real = lambda x: F.try_to_timestamp(F.concat_ws("-", F.floor(x / 228) + 1900, F.floor(x % 228 / 19) + 1, x % 19 + 13), F.lit("y-M-d")).isNotNull()
    number = F.when((day > 12) & (day < 32) & month.between(1, 12), ((year - 1900) * 228 + (month - 1) * 19 + day - 13).cast("long"))
    step = lambda x: permute(x, 200 * 228, key, secret_hash)
    walked = F.transform(F.filter(F.array(number), real), lambda x: F.aggregate(
        F.sequence(F.lit(1), F.lit(DATE_STEPS)), step(x), lambda y, _: F.when(real(y), y).otherwise(step(y))))
    high = F.transform(walked, lambda x: F.struct((x % 19 + 13).alias("day"), (F.floor(x % 228 / 19) + 1).alias("month"), (F.floor(x / 228) + 1900).alias("year")))
    moved = F.transform(high, lambda x: F.when(a > 12, _written(x["day"], x["month"], x["year"])).otherwise(_written(x["month"], x["day"], x["year"])))
    return F.coalesce(F.get(low, F.lit(0)), F.get(moved, F.lit(0)))


def _address(s: Column, key: Column) -> Column:
    parts = F.transform(F.split(s, "[.]"), lambda p: p.cast("long"))
    both = mix(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], 65536, 65536, key, secret_hash)
    return F.concat_ws(".", *[x for h in ("a", "b") for x in (F.floor(both[h] / 256), both[h] % 256)])


def _phone(s: Column, key: Column) -> Column:
    digits = _digits(s)
    country = F.greatest(F.length(digits) - 10, F.lit(0))
    return fill(s, F.concat(F.left(digits, country), permute_digits(F.right(digits, F.length(digits) - country), key)))


def _email(s: Column, key: Column) -> Column:
    """Addresses have no numbers to permute: a keyed hash of the lower-case address names a mailbox nobody has."""
    return F.concat(F.lit("u"), F.left(F.sha2(F.concat_ws(":", key, F.lower(s)), 256), F.lit(16)), F.lit("@example.invalid"))


def pseudonym(s: Column, key: Column) -> Column:
    """The pseudonym of one match of :data:`ANY`; what isn't valid in its format stays as it is."""
    whole = lambda pattern: s.rlike(f"^(?:{pattern})$")
    return F.coalesce(
        F.when(whole(EMAIL), _email(s, key)).when(whole(IPV4), _address(s, key)).when(whole(DATE), _date(s, key))
        .when(whole(SOCIAL), fill(s, permute_digits(_digits(s), key))).when(whole(PHONE), _phone(s, key)).otherwise(_card(s, key)), s)


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with card, phone and social security numbers, dates, IPv4 and e-mail addresses replaced.

    Who knows ``key`` can compute the pseudonym of any value. Cards are
    recognised by their check digit, and pseudonyms have a valid one. A null
    text stays null, repeated rows stay alike, and other columns stay as they are.
    Texts of any length are worked on as a whole. An empty table gives no rows.
    """
    return docs.withColumn(text_col, replace_each(F.col(text_col), ANY, lambda s: pseudonym(s, F.lit(key))))


def pseudonymous_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document under pseudonyms, by the key in ``spark.parcelstar.pseudonymKey`` or else one of this run."""
    key = spark.conf.get("spark.parcelstar.pseudonymKey", None) or secrets.token_hex(16)
    return pseudonymise(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), key)

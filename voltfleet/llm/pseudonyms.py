"""Format-preserving pseudonyms for personal data in texts.

Card numbers, telephone numbers, social security numbers, IP addresses, dates, e-mail names and
access keys are found by pattern and checked for validity. Each is written as a list of small
numbers with their ranges (digits, letters, address bytes, the parts of a day number) and permuted
by a keyed Feistel network over that list. The result has the same format and is valid again, the
same value gets the same pseudonym in every document, and the holder of the key can reverse it.

All work is done by built-in DataFrame functions, within each row.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
#: Session setting that holds the secret key.
KEY_SETTING = "spark.voltfleet.pseudonymKey"
#: Most steps to an allowed value; at least 0.6 of all values are allowed, so 40 steps miss one time in 10**15.
WALK = 40
#: A Gregorian cycle of 400 years has 146,097 = 189 x 773 days; dates stay within 1800 to 2199.
CYCLE = (189, 773)
CYCLE_START = "1800-01-01"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
PATTERNS = {
    "email": r"(?<![\w.+%-])[\w.+%-]+(?=@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)",
    "date": r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![\w/-]|\.\d)",
    "ssn": r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
    "key": r"(?<!\w)(?:AKIA|ASIA)[A-Z0-9]{16}(?!\w)",
    "phone": r"(?<![\w+])(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}(?!\w)",
    # a short last group before a point or slash starts an address or a date
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-]|(?<=[ -]\d{1,3})[./]\d)",
}

#: Every pattern needs one of these, so a text without them is not searched further.
HINT = "[0-9@]|A[KS]IA"


def _digits(value: F.Column) -> F.Column:
    return F.regexp_replace(value, r"\D", "")


def luhn_sum(digits: F.Column) -> F.Column:
    """Luhn sum modulo 10 of a digit string whose last digit is the check digit."""
    places = F.transform(F.reverse(F.split(digits, "")), lambda d, k: F.when(
        k % 2 == 1, F.get(F.array(*(F.lit(v) for v in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int"))).otherwise(d.cast("int")))
    return F.aggregate(places, F.lit(0), lambda total, d: total + d) % 10


def feistel(values: F.Column, ranges: F.Column, key: str, kind: str, reverse: bool = False) -> F.Column:
    """Permute ``values`` (array<int>), each below its entry in ``ranges``.

    Rounds alternate between the odd and the even places: one half is shifted by amounts that a
    keyed hash derives from the other half. A single value gets a shift that only the key fixes.
    """
    def turn(state: F.Column, number: F.Column) -> F.Column:
        fixed = F.concat_ws(",", F.filter(state, lambda _, k: (k + number) % 2 == 0))
        return F.transform(state, lambda v, k: F.when((k + number) % 2 == 0, v).otherwise(F.pmod(
            v + (-1 if reverse else 1) * F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), number, k, fixed), 256), 1, 13), 16, 10).cast("long"),
            F.get(ranges, k)).cast("int")))

    order = F.sequence(F.lit(ROUNDS), F.lit(1)) if reverse else F.sequence(F.lit(1), F.lit(ROUNDS))
    return F.aggregate(order, values.cast("array<int>"), turn)


def _put_back(value: F.Column, pattern: str, pieces: F.Column) -> F.Column:
    """``value`` with its matches of ``pattern`` replaced in order by ``pieces``."""
    between = F.split(value, pattern, -1)
    return F.array_join(F.flatten(F.zip_with(between, pieces, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")


def _characters(value: F.Column, key: str, kind: str, reverse: bool) -> F.Column:
    """Permute digits and letters within their classes; other characters stay."""
    signs = F.regexp_extract_all(value, F.lit("[0-9A-Za-z]"), F.lit(0))
    ranges = F.transform(signs, lambda c: F.when(c.rlike("[0-9]"), 10).otherwise(26))
    first = F.transform(signs, lambda c: F.when(c.rlike("[0-9]"), 48).when(c.rlike("[a-z]"), 97).otherwise(65))
    moved = feistel(F.zip_with(signs, first, lambda c, f: F.ascii(c) - f), ranges, key, kind, reverse)
    return _put_back(value, "[0-9A-Za-z]", F.zip_with(moved, first, lambda v, f: F.char(v + f)))


def _numbers(value: F.Column, lowest: F.Column, ranges: F.Column, pattern: str, key: str, kind: str, reverse: bool) -> F.Column:
    """Permute the numbers that ``pattern`` finds in ``value``, each from ``lowest`` on."""
    found = F.regexp_extract_all(value, F.lit(pattern), F.lit(0)).cast("array<int>")
    moved = feistel(F.zip_with(found, lowest, lambda v, low: v - low), ranges, key, kind, reverse)
    return _put_back(value, pattern, F.zip_with(moved, lowest, lambda v, low: (v + low).cast("string")))


def _ints(*values: int) -> F.Column:
    return F.array(*(F.lit(v) for v in values))


def _walk(start: F.Column, step: Callable[[F.Column], F.Column], allowed: Callable[[F.Column], F.Column]) -> F.Column:
    """Repeat a permutation until its value is allowed again, which permutes the allowed values and can be reversed."""
    return F.aggregate(F.sequence(F.lit(1), F.lit(WALK)), start, lambda now, k: F.when((k > 1) & allowed(now), now).otherwise(step(now)))


def _card(value: F.Column, key: str, reverse: bool) -> F.Column:
    """The longest run of digit groups that is a card number gets a pseudonym; a date or code beside it stays."""
    sizes = F.transform(F.split(value, "[ -]"), F.length)
    ends = F.transform(sizes, lambda _, k: F.aggregate(F.slice(sizes, 1, k + 1), F.lit(0), lambda total, n: total + n))
    runs = F.flatten(F.transform(ends, lambda end, k: F.transform(F.slice(sizes, 1, k + 1), lambda n, j: F.struct(
        (F.get(ends, j) - n - end).alias("less"), (F.get(ends, j) - n + 1).alias("at")))))
    runs = F.array_sort(F.filter(runs, lambda run: run["less"] <= -13))

    def cut(digits: F.Column, run: F.Column) -> F.Column:
        return F.substring(digits, run["at"], -run["less"])

    def first(digits: F.Column) -> F.Column:
        return F.get(F.filter(runs, lambda run: luhn_sum(cut(digits, run)) == 0), F.lit(0))

    def moved(digits: F.Column, run: F.Column) -> F.Column:
        return F.concat(F.substring(digits, F.lit(1), run["at"] - 1), _card_number(cut(digits, run), key, reverse),
                        F.substring(digits, run["at"] - run["less"], F.length(digits)))

    whole = _digits(value)
    inner = F.get(F.transform(F.array(first(whole)), lambda run: F.when(run.isNotNull(), _walk(
        whole, lambda now: moved(now, run), lambda now: first(now) == run))), F.lit(0))
    return _put_back(value, r"\d", F.split(F.when(luhn_sum(whole) == 0, _card_number(whole, key, reverse)).otherwise(inner), ""))


def _card_number(value: F.Column, key: str, reverse: bool) -> F.Column:
    """The first digit (the card network) stays, the last is computed anew."""
    digits = F.split(value, "")
    inner = F.slice(digits, 2, F.size(digits) - 2).cast("array<int>")
    moved = feistel(inner, F.transform(inner, lambda _: F.lit(10)), key, "card", reverse)
    body = F.concat(F.get(digits, F.lit(0)), F.array_join(moved.cast("array<string>"), ""))
    return F.concat(body, F.pmod(10 - luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string"))


def _phone(value: F.Column, key: str, reverse: bool) -> F.Column:
    """Area code and exchange keep a first digit of 2 to 9; a leading country code stays."""
    local = F.regexp_extract(value, r"(\(?[2-9]\d\d\)?[ .-]*[2-9]\d\d[ .-]\d{4})$", 1)
    low = _ints(2, 0, 0, 2, 0, 0, 0, 0, 0, 0)
    return F.concat(F.substring(value, F.lit(1), F.length(value) - F.length(local)),
                    _numbers(local, low, F.transform(low, lambda v: 10 - v), r"\d", key, "phone", reverse))


def _date(value: F.Column, key: str, reverse: bool) -> F.Column:
    """A valid day of 1800 to 2199 becomes another one, written in the same order."""
    out = None
    for pattern, form in ((r"^\d{4}-", "yyyy-MM-dd"), (r"\.", "dd.MM.yyyy"), ("/", "MM/dd/yyyy")):
        day = F.datediff(F.to_date(F.try_to_timestamp(value, F.lit(form))), F.lit(CYCLE_START).cast("date"))
        moved = feistel(F.array(F.floor(day / CYCLE[1]).cast("int"), day % CYCLE[1]), _ints(*CYCLE), key, "date", reverse)
        text = F.date_format(F.date_add(F.lit(CYCLE_START).cast("date"), F.get(moved, F.lit(0)) * CYCLE[1] + F.get(moved, F.lit(1))), form)
        text = F.when(day.between(0, CYCLE[0] * CYCLE[1] - 1), text)
        out = F.when(value.rlike(pattern), text) if out is None else out.when(value.rlike(pattern), text)
    return F.coalesce(out, F.when(value.rlike("/"), _day_first(value, key, reverse)))


def _day_first(value: F.Column, key: str, reverse: bool) -> F.Column:
    """A slashed date that is only valid day first; the new day is over 12 too, so it reads the same way."""
    start, days = F.lit(CYCLE_START).cast("date"), CYCLE[0] * CYCLE[1]
    day = F.datediff(F.to_date(F.try_to_timestamp(value, F.lit("dd/MM/yyyy"))), start)

    def step(now: F.Column) -> F.Column:
        parts = feistel(F.array(F.floor(now / CYCLE[1]).cast("int"), now % CYCLE[1]), _ints(*CYCLE), key, "date", reverse)
        return F.aggregate(parts, F.lit(0), lambda total, v: total * CYCLE[1] + v)

    moved = _walk(day, step, lambda now: F.dayofmonth(F.date_add(start, now)) > 12)
    return F.when(day.between(0, days - 1), F.date_format(F.date_add(start, moved), "dd/MM/yyyy"))


def _ip(value: F.Column, key: str, reverse: bool) -> F.Column:
    parts = F.split(value, r"\.").cast("array<int>")
    moved = feistel(parts, _ints(256, 256, 256, 256), key, "ip", reverse)
    return F.when(F.array_max(parts) < 256, F.array_join(moved.cast("array<string>"), "."))


def pseudonym(value: F.Column, key: str, reverse: bool = False) -> F.Column:
    """The pseudonym of one found value; NULL if it is not valid in its format."""
    whole = {kind: f"^(?:{pattern.split('(?=@')[0]})$" for kind, pattern in PATTERNS.items()}
    ssn = F.when(~value.rlike("^(?:000|666|9)") & ~value.rlike("-00-|-0000$"), value)
    return (
        F.when(value.rlike(whole["ip"]), _ip(value, key, reverse))
        .when(value.rlike(whole["date"]), _date(value, key, reverse))
        .when(value.rlike(whole["ssn"]), _characters(ssn, key, "ssn", reverse))
        .when(value.rlike(whole["key"]), F.concat(F.substring(value, 1, 4), _characters(F.substring(value, 5, 16), key, "key", reverse)))
        .when(value.rlike(whole["phone"]), _phone(value, key, reverse))
        .when(value.rlike(whole["card"]), _card(value, key, reverse))
        .otherwise(_characters(value, key, "email", reverse))
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text", reverse: bool = False) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced and a count of replacements, ``n_replaced``.

    ``reverse`` with the same key restores the original. What has the form of a number but fails its
    check (a card's Luhn digit, an address byte over 255, a day that does not exist) stays as it is.
    NULL stays NULL; empty texts stay empty. A column ``n_replaced`` of ``docs`` is replaced.
    """
    pattern = "|".join(PATTERNS.values())
    values = F.when(F.col(text).rlike(HINT), F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0)))
    found = docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("old"), F.when(F.size(values) > 0, values).alias("values"))
    found = found.withColumns({"between": F.when(F.col("values").isNotNull(), F.split("old", pattern, -1)),
                               "new": F.transform("values", lambda v: pseudonym(v, key, reverse))})
    pieces = F.zip_with("new", "values", lambda n, v: F.coalesce(n, v))
    joined = F.array_join(F.flatten(F.zip_with("between", pieces, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    columns = [F.coalesce(joined, F.col("old")).alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns if c != "n_replaced"]
    return found.select(*columns, F.coalesce(F.size(F.filter("new", lambda n: n.isNotNull())), F.lit(0)).alias("n_replaced"))


def pseudonymise_job(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """The documents table with pseudonyms for personal data.

    The key is ``key`` or the session's setting ``KEY_SETTING``. Without either a random one is
    drawn: pseudonyms then link equal values of this run only, and nobody can reverse them.
    """
    key = key or spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)
    return pseudonymise(spark.read.parquet(f"{root}/documents.parquet"), key)

"""Replacing personal numbers, dates and addresses by keyed pseudonyms of the same format.

Every value is validated, read as a pair of numbers and put through a Feistel permutation whose
round function is a keyed hash. A permutation never maps two values to one, so the same person
keeps one pseudonym across all documents and different persons stay apart; card numbers keep a
right check digit, dates stay dates and separators stay where they were. All of it is built-in
column expressions.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
START, END = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{N}])"
KINDS = {
    # One run of letters, digits and points, no repeated group: the regex engine recurses into those.
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-][A-Za-z0-9.-]*\.[A-Za-z]{2,}",
    "ip": r"(?<![\p{L}\p{N}.])\d{1,3}(?:\.\d{1,3}){3}(?![\p{L}\p{N}]|\.\d)",
    "date": START + r"(?:\d{4}([-/.])\d{2}\1\d{2}|\d{2}([-/.])\d{2}\2\d{4})" + END,
    "ssn": START + r"\d{3}-\d{2}-\d{4}" + END,
    "phone": r"(?<![\p{L}\p{N}+])(?:(?:\+?\d{1,3}[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}"
             r"|\+\d{1,3}(?:[ .-]\d{2,8}){2,4}|\+\d{8,15}|\d{3}-\d{3}-\d{4})" + END,
    "card": START + r"(?:\d{13,19}|\d{4}([ -])\d{4}\3\d{4}\3\d{1,7}|\d{4}([ -])\d{6}\4\d{5})" + END,
}
ANY_KIND = "|".join(KINDS.values())
FIRST_YEAR, MONTHS = 1900, 2400
# Days that can also be a month, and the others: layouts that put them first or second stay apart.
EARLY_DAYS, LATE_DAYS = 12, 19
# Country calling codes of one and of two digits; all others have three.
CALLING_CODE = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
LAYOUTS = ("yyyy-MM-dd", "dd-MM-yyyy", "MM-dd-yyyy")


def once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed a single time, however often it is used."""
    return F.transform(F.array(value), then)[0]


def _hash(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(key), *[p.cast("string") for p in parts]), 256)


def _number(hex_digits: Column) -> Column:
    return F.conv(hex_digits, 16, 10).cast("bigint")


def permute(left: Column, right: Column, sizes: tuple[Column, Column], key: str) -> Column:
    """Permute pairs below ``sizes``; returns a struct of ``l`` and ``r``."""
    def step(pair: Column, i: Column) -> Column:
        def drawn(other):
            return _number(F.substring(_hash(key, i, sizes[0], sizes[1], other), 1, 14))
        return F.when(i % 2 == 1, F.struct(
            ((pair["l"] + drawn(pair["r"])) % sizes[0]).alias("l"), pair["r"].alias("r"))
        ).otherwise(F.struct(
            pair["l"].alias("l"), ((pair["r"] + drawn(pair["l"])) % sizes[1]).alias("r")))

    start = F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def _padded(number: Column, width: Column) -> Column:
    return F.right(F.concat(F.repeat(F.lit("0"), width), number.cast("string")), width)


def permute_digits(digits: Column, key: str) -> Column:
    """A digit string of 2 to 18 digits as another of the same length."""
    def halves(parts: Column) -> Column:
        widths = F.length(parts["l"]), F.length(parts["r"])
        sizes = tuple(F.pow(F.lit(10), width).cast("bigint") for width in widths)
        return once(F.struct(sizes[0].alias("l"), sizes[1].alias("r")), lambda size: once(
            permute(parts["l"], parts["r"], (size["l"], size["r"]), key),
            lambda pair: F.concat(_padded(pair["l"], widths[0]), _padded(pair["r"], widths[1]))))

    return once(digits, lambda all_digits: once(F.struct(
        F.left(all_digits, F.floor(F.length(all_digits) / 2).cast("int")).alias("l"),
        F.substring(all_digits, F.floor(F.length(all_digits) / 2).cast("int") + 1,
                    F.length(all_digits)).alias("r")), halves))


def permute_letters(word: Column, key: str) -> Column:
    """Letters and digits of a word as others of their kind; other signs stay."""
    def shifted(text: Column, other: Column, i: Column) -> Column:
        def one(j: Column, drawn: Column) -> Column:
            sign = F.substring(text, j, F.lit(1))
            by = _number(F.substring(drawn, (j * 2) % 62 + 1, F.lit(2)))
            out = sign
            for first, size in ((48, 10), (65, 26), (97, 26)):
                code = F.ascii(sign) - first
                out = F.when((code >= 0) & (code < size),
                             F.char((code + by) % size + first)).otherwise(out)
            return out
        return F.when(F.length(text) > 0, once(_hash(key, i, other), lambda drawn: F.array_join(
            F.transform(F.sequence(F.lit(1), F.length(text)), lambda j: one(j, drawn)), "")
        )).otherwise(F.lit(""))

    def step(pair: Column, i: Column) -> Column:
        return F.when(i % 2 == 1, F.struct(
            shifted(pair["l"], pair["r"], i).alias("l"), pair["r"].alias("r"))
        ).otherwise(F.struct(
            pair["l"].alias("l"), shifted(pair["r"], pair["l"], i).alias("r")))

    half = F.ceil(F.length(word) / 2).cast("int")
    start = F.struct(F.left(word, half).alias("l"),
                     F.substring(word, half + 1, F.length(word)).alias("r"))
    return once(F.aggregate(F.sequence(F.lit(1), F.lit(4)), start, step),
                lambda pair: F.concat(pair["l"], pair["r"]))


def _laid_out(digits: Column, like: Column) -> Column:
    """Put digits in place of the digits of ``like``, separators unchanged."""
    def step(state: Column, j: Column) -> Column:
        sign = F.substring(like, j, F.lit(1))
        digit = sign.rlike("[0-9]")
        return F.struct(
            F.concat(state["out"], F.when(digit, F.substring(digits, state["k"], F.lit(1)))
                     .otherwise(sign)).alias("out"),
            (state["k"] + digit.cast("int")).alias("k"))
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("k"))
    return F.aggregate(F.sequence(F.lit(1), F.length(like)), start, step)["out"]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn_sum(digits: Column) -> Column:
    def value(j: Column) -> Column:
        doubled = F.substring(digits, -j, F.lit(1)).cast("int") * (2 - j % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)
    return F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), value), F.lit(0),
                       lambda total, x: total + x)


def _card(text: Column, key: str) -> Column:
    def changed(digits: Column) -> Column:
        body = F.concat(F.left(digits, F.lit(1)), permute_digits(
            F.substring(digits, F.lit(2), F.length(digits) - 2), key))
        new = once(body, lambda b: F.concat(
            b, ((10 - luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))
        return F.when(luhn_sum(digits) % 10 == 0,
                      once(new, lambda n: _laid_out(n, text))).otherwise(text)

    return once(_digits(text), changed)


def _phone(text: Column, key: str) -> Column:
    """The number after the country's code changes, alike however the whole is spelled."""
    def changed(digits: Column) -> Column:
        code = F.when(text.startswith("+"), F.length(F.regexp_extract(digits, CALLING_CODE, 0))).otherwise(
            F.greatest(F.length(digits) - 10, F.lit(0)))
        return once(code, lambda n: once(permute_digits(
            F.substring(digits, n + 1, F.length(digits)), key), lambda new: _laid_out(
                F.concat(F.left(digits, n), new), text)))

    return once(_digits(text), changed)


def _ip(text: Column, key: str) -> Column:
    def changed(octets: Column) -> Column:
        size = F.lit(65536).cast("bigint")
        pair = permute(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], (size, size), key)
        return F.when(F.exists(octets, lambda o: o > 255), text).otherwise(
            once(pair, lambda p: F.concat_ws(".", *[
                F.floor(p[side] / 256).cast("string") if high else (p[side] % 256).cast("string")
                for side in "lr" for high in (True, False)])))

    return once(F.split(text, r"\.").cast("array<bigint>"), changed)


def _ssn(text: Column, key: str) -> Column:
    def changed(parts: Column) -> Column:
        area, group, serial = (parts[i] for i in range(3))
        valid = (area > 0) & (area != 666) & (area < 900) & (group > 0) & (serial > 0)
        pair = permute(area - F.when(area > 666, 2).otherwise(1), (group - 1) * 9999 + serial - 1,
                       (F.lit(898).cast("bigint"), F.lit(99 * 9999).cast("bigint")), key)
        return F.when(valid, once(pair, lambda p: F.concat_ws(
            "-", _padded(p["l"] + F.when(p["l"] > 664, 2).otherwise(1), F.lit(3)),
            _padded(F.floor(p["r"] / 9999) + 1, F.lit(2)),
            _padded(p["r"] % 9999 + 1, F.lit(4))))).otherwise(text)

    return once(F.split(text, "-").cast("array<bigint>"), changed)


def _date(text: Column, key: str) -> Column:
    plain = F.regexp_replace(text, "[/.]", "-")

    def number(layout: str) -> Column:
        return F.to_date(F.try_to_timestamp(plain, F.lit(layout)))

    def date_of(pair: Column, early: Column) -> Column:
        """The date of a month and day number, null if that month has no such day."""
        month = F.add_months(F.lit(f"{FIRST_YEAR}-01-01").cast("date"), pair["l"].cast("int"))
        day = (pair["r"] + F.when(early, 1).otherwise(EARLY_DAYS + 1)).cast("int")
        return F.when(day <= F.dayofmonth(F.last_day(month)), F.date_add(month, day - 1))

    def moved(date: Column) -> Column:
        early = F.dayofmonth(date) <= EARLY_DAYS
        sizes = F.lit(MONTHS).cast("bigint"), F.when(early, EARLY_DAYS).otherwise(LATE_DAYS).cast("bigint")
        start = F.struct(((F.year(date) - FIRST_YEAR) * 12 + F.month(date) - 1).cast("bigint").alias("l"),
                         (F.dayofmonth(date) - F.when(early, 1).otherwise(EARLY_DAYS + 1)).cast("bigint").alias("r"))
        # A step onto 30 February goes on until it meets a real day, so dates stay one to one. One
        # step in 33 does; 20 in a row practically never.
        pair = F.aggregate(F.sequence(F.lit(1), F.lit(20)), F.struct(
            start["l"].alias("l"), start["r"].alias("r"), F.lit(False).alias("done")),
            lambda at, i: F.when(at["done"], at).otherwise(once(
                permute(at["l"], at["r"], sizes, key), lambda to: F.struct(
                    to["l"].alias("l"), to["r"].alias("r"), date_of(to, early).isNotNull().alias("done")))))
        return once(pair, lambda p: date_of(p, early))

    def changed(value: Column) -> Column:
        date, layout = value["day"], value["layout"]
        texts = once(moved(date), lambda new: F.when(layout == 0, F.date_format(new, LAYOUTS[0])).when(
            layout == 1, F.date_format(new, LAYOUTS[1])).otherwise(F.date_format(new, LAYOUTS[2])))
        return F.when(F.year(date).between(FIRST_YEAR, FIRST_YEAR + MONTHS // 12 - 1), F.replace(
            texts, F.lit("-"), F.regexp_extract(text, "[-/.]", 0))).otherwise(text)

    # a day-first reading wins where both are possible
    read = F.when(text.rlike(r"^\d{4}"), F.struct(
        number(LAYOUTS[0]).alias("day"), F.lit(0).alias("layout"))).otherwise(once(
            number(LAYOUTS[1]), lambda day: F.when(day.isNotNull(), F.struct(
                day.alias("day"), F.lit(1).alias("layout"))).otherwise(F.struct(
                    number(LAYOUTS[2]).alias("day"), F.lit(2).alias("layout")))))
    return once(read, changed)


def pseudonym(text: Column, key: str) -> Column:
    """The pseudonym of one match of ``ANY_KIND``; values that fail validation stay."""
    email = F.concat(once(F.substring_index(text, "@", 1), lambda local: permute_letters(local, key)),
                     F.lit("@"), F.substring_index(text, "@", -1))
    return (F.when(text.contains("@"), email)
            .when(text.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), _ip(text, key))
            .when(text.rlike(r"^(\d{4}[-/.]\d{2}[-/.]\d{2}|\d{2}[-/.]\d{2}[-/.]\d{4})$"),
                  _date(text, key))
            .when(text.rlike(r"^\d{3}-\d{2}-\d{4}$"), _ssn(text, key))
            .when(text.rlike(r"[+(]|^\d{3}-\d{3}-\d{4}$"), _phone(text, key))
            .otherwise(_card(text, key)))


def pseudonymise(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with all columns, personal values in ``column`` replaced by pseudonyms.

    The same key gives the same pseudonyms in every run. Null texts stay null and texts without
    personal values stay as they are, as do values that fail validation (check digits, calendar
    dates from 1900 to 2099, octets). No row is dropped, added or moved.
    """
    text = F.col(f"`{column}`").cast("string")
    parts = F.split(text, ANY_KIND, -1)
    found = F.transform(F.regexp_extract_all(text, F.lit(ANY_KIND), F.lit(0)),
                        lambda match: pseudonym(match, key))
    joined = F.array_join(F.flatten(F.zip_with(
        parts, found, lambda part, match: F.array(part, F.coalesce(match, F.lit(""))))), "")
    # every kind holds two digits in a row, an @ or, as 8.8.8.8 does, digits around a point;
    # texts without any of these skip the long pattern
    return docs.withColumn(column, F.when(
        text.rlike(r"[0-9]{2}|@|[0-9]\.[0-9]"), joined).otherwise(text))


def session_key(spark: SparkSession) -> str:
    """The session's ``spark.emporium.pseudonym.key``.

    Without one the session gets a random key, which nobody can look up: its pseudonyms are linked
    with each other but not with those of other sessions.
    """
    key = spark.conf.get("spark.emporium.pseudonym.key", None)
    if not key:
        key = secrets.token_hex(16)
        spark.conf.set("spark.emporium.pseudonym.key", key)
    return key


def pseudonyms_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder`` with pseudonyms for personal values."""
    return pseudonymise(spark.read.parquet(f"{folder}/documents.parquet"), session_key(spark))

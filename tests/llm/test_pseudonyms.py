"""Pseudonyms of made-up personal values: one to one, linked across spellings, safe on long texts."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from emporium.llm.pseudonyms import pseudonymise, session_key


def changed(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in pseudonymise(docs, "key").orderBy("doc_id").collect()]


@pytest.mark.parametrize("layout", ["%Y-%m-%d", "%d/%m/%Y", "%m.%d.%Y"])
def test_dates_stay_different_dates(spark, layout):
    """Also where day-first and month-first dates stand side by side."""
    days = [dt.date(1899, 12, 1) + dt.timedelta(days=7 * i) for i in range(10_500)]
    days += [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(366)]
    texts = sorted({d.strftime(layout) for d in days} | {d.strftime("%d/%m/%Y") for d in days[-366:]})
    got = changed(spark, texts)
    assert len(set(got)) == len(texts)
    for new in got[::97]:
        first = layout if re.match(r"\d{4}|.*\.", new) else "%d/%m/%Y"
        try:
            dt.datetime.strptime(new, first)
        except ValueError:
            dt.datetime.strptime(new, "%d.%m.%Y")


def test_a_date_has_one_pseudonym_in_every_layout(spark):
    for date in (dt.date(2021, 3, 25), dt.date(1984, 2, 29)):
        iso, day_first, month_first = changed(spark, [date.strftime(f) for f in ("%Y-%m-%d", "%d/%m/%Y", "%m/%d/%Y")])
        year, month, day = iso.split("-")
        assert (day_first, month_first) == (f"{day}/{month}/{year}", f"{month}/{day}/{year}")
        assert iso != date.isoformat()


def test_a_phone_number_has_one_pseudonym_in_every_spelling(spark):
    british = changed(spark, ["+44 20 7946 0123", "+442079460123", "+44-20-7946-0123"])
    assert len({re.sub(r"[^0-9]", "", t) for t in british}) == 1 and british[0].startswith("+44 ")
    american = changed(spark, ["+1 (202) 555-0143", "(202) 555-0143", "202-555-0143", "+12025550143"])
    assert len({re.sub(r"[^0-9]", "", t)[-10:] for t in american}) == 1
    assert all("5550143" not in re.sub(r"[^0-9]", "", t) for t in american + british)


def test_very_long_addresses(spark):
    domain = "a." * 100_000 + "com"
    got = changed(spark, [f"x@{domain} and jo@b.org", "a@" * 50_000, "1." * 100_000, "x@" + "a" * 100_000])
    assert got[0].split(" ")[0].endswith("@" + domain) and "jo@b.org" not in got[0]
    assert len(got[1]) == 100_000


def test_repeated_rows_and_columns_stay(spark):
    docs = spark.createDataFrame([(1, "call 202-555-0143", "x"), (1, "call 202-555-0143", "x"), (None, None, "y")],
                                 "doc_id long, text string, key string")
    got = pseudonymise(docs, "key")
    assert got.schema == docs.schema and got.count() == 3 and got.where("doc_id = 1").distinct().count() == 1


def test_a_session_keeps_its_random_key(spark):
    assert session_key(spark) == session_key(spark) != session_key(spark.newSession())

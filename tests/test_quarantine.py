"""Damaged CSV records are set aside whole; the files below are corrupted on purpose."""

from __future__ import annotations

import pytest

from emporium.plans.loads import new_warehouse
from emporium.sources import specs
from emporium.sources.extracts import read_csv
from emporium.sources.quarantine import load_with_quarantine, quarantine_table

DATES = "2023-01-01 10:00:00,2023-01-02 00:00:00"
GOOD = [f'"r1","o1",5,"a ""b"", c","line\r\nbreak, ""quoted""\n end ",{DATES}', f"r2,o2,1,,,{DATES}",
        f"r2,o2,1,,,{DATES}", f'r3,o3,,," ",{DATES}']
BAD = {f'"r4","o4",oops,"x, y","two\nlines",{DATES}': "bad_value",
       "r5,o5,5,,,2023-01-01 10:00:00,yesterday": "bad_value",
       '"r6","o6",5,,"a, ""b"",\nc",2023-01-01 10:00:00': "missing_field",
       "r7": "missing_field",
       f'"r8","o8",5,"t, t",,{DATES},': "extra_field",
       f"r9,o9,5,,{'long, ' * 9000},{DATES}": "extra_field"}


@pytest.fixture
def files(tmp_path):
    folder = tmp_path / "reviews.csv"
    folder.mkdir()
    bad = list(BAD)
    (folder / "1.csv").write_bytes("\n".join(["any,header", *GOOD[:2], *bad[:3]]).encode())
    (folder / "2.csv").write_bytes("\n".join(["any,header", *bad[3:], *GOOD[2:]]).encode())
    return str(folder)


def test_good_and_damaged_records_add_up(spark, files):
    wh = new_warehouse(spark, "quarantine")
    for times in (1, 2):
        records = load_with_quarantine(wh, files, specs.ORDER_REVIEWS)
        assert records.count() == len(GOOD) + len(BAD)
        set_aside = wh.read(quarantine_table(specs.ORDER_REVIEWS)).collect()
        assert {r["record"]: r["reason"] for r in set_aside} == BAD and len(set_aside) == times * len(BAD)
        stored = [tuple(r)[:5] for r in wh.read(specs.ORDER_REVIEWS.name).collect()]
        assert sorted(stored, key=repr) == sorted(times * [
            ("r1", "o1", 5, 'a "b", c', 'line\r\nbreak, "quoted"\n end '), ("r2", "o2", 1, None, None),
            ("r2", "o2", 1, None, None), ("r3", "o3", None, None, " ")], key=repr)


def test_the_strict_reader_still_fails(spark, files):
    with pytest.raises(Exception):
        read_csv(spark, files, specs.ORDER_REVIEWS).collect()

"""Cleaning operators on a small hand-built sales table (addresses are made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.operators import cleaning as C
from tidewater.plans import housing as H
from tidewater.sources import HOUSING

T = dt.datetime
ROWS = [
    (1, "P1", "12 ELM ST, AVON", "12 ELM ST, AVON, TN", T(2015, 3, 1, 10), 100000.0, "L1", "Y"),
    (2, "P1", None, None, T(2015, 3, 1), 100000.0, "L1", "Yes"),
    (3, "P2", "5 OAK AVE, BRAY", "5 ST. JOHN RD, BRAY, TN", T(2016, 1, 1), 50000.0, "L2", "n"),
    (4, "P2", "7 OAK AVE, UNIT 2, BRAY", "BRAY, TN", T(2016, 2, 1), 60000.0, "L3", "No"),
    (5, "P2", None, "P.O. BOX 4, BRAY, TN", T(2016, 3, 1), 70000.0, "L4", "N"),
    (6, "P3", None, None, T(2017, 1, 1), 80000.0, "L5", None),
    (7, None, "NO COMMA RD", None, T(2017, 2, 1), 90000.0, "L6", "No"),
    (8, None, None, None, T(2017, 3, 1), 95000.0, "L7", "No"),
]


@pytest.fixture()
def sales(spark):
    rows = [(uid, parcel, "LAND", prop, date, price, legal, flag, "OWNER", owner, 1.0,
             "GENERAL", 1.0, 1.0, 2.0, 1990, 3, 2, 1)
            for uid, parcel, prop, owner, date, price, legal, flag in ROWS]
    return spark.createDataFrame(rows, HOUSING)


def by_id(df, *cols):
    return {r["unique_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_fill_uses_smallest_donor_and_keeps_rows(spark, sales):
    filled = C.fill_from_peers(sales, "parcel_id", "property_address")
    assert filled.count() == sales.count()
    got = by_id(filled, "property_address")
    assert got[2] == ("12 ELM ST, AVON",)
    assert got[5] == ("5 OAK AVE, BRAY",)
    assert got[6] == (None,) and got[8] == (None,)
    again = C.fill_from_peers(filled, "parcel_id", "property_address")
    assert by_id(again, "property_address") == got


def test_split_property_first_comma(spark, sales):
    filled = C.fill_from_peers(sales, "parcel_id", "property_address")
    got = by_id(C.split_first(filled, "property_address", H.PROPERTY_PARTS), *H.PROPERTY_PARTS)
    assert got[1] == ("12 ELM ST", " AVON")
    assert got[4] == ("7 OAK AVE", " UNIT 2, BRAY")
    assert got[7] == (None, "NO COMMA RD")
    assert got[6] == (None, None)


def test_split_owner_from_right(spark, sales):
    got = by_id(C.split_from_right(sales, "owner_address", H.OWNER_PARTS), *H.OWNER_PARTS)
    assert got[1] == ("12 ELM ST", " AVON", " TN")
    assert got[3] == (" JOHN RD", " BRAY", " TN")
    assert got[4] == (None, "BRAY", " TN")
    assert got[5] == (None, None, None)
    assert got[2] == (None, None, None)


def test_peer_candidates_pairs(spark, sales):
    pairs = C.peer_candidates(sales, "parcel_id", "unique_id", "property_address")
    assert sorted((r.a_unique_id, r.b_unique_id) for r in pairs.collect()) == [(2, 1), (5, 3), (5, 4)]


def test_value_counts_before_and_after_recode(spark, sales):
    before = {r[0]: r[1] for r in C.value_counts(sales, "sold_as_vacant").collect()}
    assert before == {"No": 3, "Y": 1, "Yes": 1, "N": 1, "n": 1, None: 0}
    after = {r[0]: r[1] for r in C.value_counts(C.recode_column(sales, "sold_as_vacant"),
                                                "sold_as_vacant").collect()}
    assert after == {"Yes": 2, "No": 5, None: 0}


def test_recode_rules(spark):
    df = spark.createDataFrame([(v,) for v in ["Y", "y", "N ", " Y", "yes", "Yes", None]], "f string")
    got = [r.f for r in C.recode_column(df, "f").collect()]
    assert got == ["Yes", "Yes", "No", " Y", "yes", "Yes", None]


def test_dedup_needs_the_repair_steps_first(spark, sales):
    assert C.deduplicate(sales, H.SALE_KEYS, "unique_id").count() == 8
    repaired = H.repaired(sales)
    kept = C.deduplicate(repaired, H.SALE_KEYS, "unique_id")
    assert sorted(r.unique_id for r in kept.collect()) == [1, 3, 4, 5, 6, 7, 8]
    assert C.deduplicate(kept, H.SALE_KEYS, "unique_id").count() == 7
    groups = C.duplicate_groups(repaired, H.SALE_KEYS, "unique_id").collect()
    assert [(g.copies, g.kept_unique_id, g.removed_unique_ids) for g in groups] == [(2, 1, [2])]


def test_null_keys_group_together(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, "a")], "unique_id long, k string")
    got = by_id(C.number_duplicates(df, ["k"], "unique_id"), "row_num")
    assert got == {1: (1,), 2: (2,), 3: (1,)}


def test_drop_unknown_column_raises(spark, sales):
    with pytest.raises(ValueError):
        C.drop_columns(sales, "owner_address", "SaleDate_raw")


def test_null_profile(spark, sales):
    prof = {r.column_name: (r.null_count, r.row_count) for r in C.null_profile(sales).collect()}
    assert prof["property_address"] == (4, 8) and prof["unique_id"] == (0, 8)


def test_whole_cleaning(spark, sales, tmp_path):
    from tidewater.sources import write_table
    out = write_table(H.clean(sales), str(tmp_path / "clean"))
    assert "sale_date" not in out.columns and "SaleDateConverted" in out.columns
    got = by_id(out, "sold_as_vacant", "PropertySplitAddress")
    assert sorted(got) == [1, 3, 4, 5, 6, 7, 8]
    assert got[5] == ("No", "5 OAK AVE")


def test_cleaning_plan_has_no_python(spark, sales):
    plan = H.clean(sales)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "CartesianProduct" not in plan


def test_standardize_keeps_type(spark, sales):
    out = C.standardize_dates(sales, "sale_date", "d")
    assert dict(out.dtypes)["sale_date"] == "timestamp_ntz"
    assert out.where(F.hour("sale_date") != 0).count() == 0

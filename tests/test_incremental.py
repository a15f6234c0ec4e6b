"""Merging batches of sales gives the same table as cleaning them all at once."""

import datetime as dt
import re

from pyspark.sql import functions as F

from tests.compare import assert_same, spark_rows
from tidewater.plans.housing import clean
from tidewater.plans import housing_incremental as inc
from tidewater.plans.housing_incremental import committed_batches, merge_batch, read_cleaned
from tidewater.sources import HOUSING, load


def test_batches_in_any_split_equal_full_clean(spark, odd_dir, tmp_path):
    housing = load(spark, odd_dir, "housing")
    want = spark_rows(clean(housing))
    late_first = housing.where(F.col("unique_id") % 2 == 1)
    early = housing.where(F.col("unique_id") % 2 == 0)
    store = str(tmp_path / "store")
    for i, batch in enumerate([late_first, early, late_first.limit(50)]):
        merge_batch(spark, batch, store, f"b{i}")
    assert_same(spark_rows(read_cleaned(spark, store)), want, "incremental")
    assert committed_batches(spark, store) == ["b0", "b1", "b2"]


def test_later_batch_fills_and_replaces_survivor(spark, tmp_path):
    from tests.test_cleaning import ROWS

    rows = [(uid, parcel, "LAND", prop, date, price, legal, flag, "OWNER", owner, 1.0,
             "GENERAL", 1.0, 1.0, 2.0, 1990, 3, 2, 1)
            for uid, parcel, prop, owner, date, price, legal, flag in ROWS]
    df = spark.createDataFrame(rows, HOUSING)
    store = str(tmp_path / "store")
    merge_batch(spark, df.where("unique_id = 2"), store, "first")
    only = read_cleaned(spark, store).collect()
    assert [(r.unique_id, r.PropertySplitAddress) for r in only] == [(2, None)]
    merge_batch(spark, df.where("unique_id = 1"), store, "second")
    after = read_cleaned(spark, store).collect()
    assert [(r.unique_id, r.PropertySplitAddress) for r in after] == [(1, "12 ELM ST")]


def test_resume_after_failed_commit_has_no_duplicates(spark, odd_dir, tmp_path, monkeypatch):
    housing = load(spark, odd_dir, "housing")
    first, second = housing.where("unique_id % 2 = 0"), housing.where("unique_id % 2 = 1")
    store = str(tmp_path / "store")
    merge_batch(spark, first, store, "b0")

    def fail(self, path, text):
        raise OSError("simulated failure before the commit")

    with monkeypatch.context() as m:
        m.setattr(inc.Files, "write_text", fail)
        try:
            merge_batch(spark, second, store, "b1")
        except OSError:
            pass
    assert committed_batches(spark, store) == ["b0"]
    assert read_cleaned(spark, store).count() == clean(first).count()
    merge_batch(spark, second, store, "b1")
    merge_batch(spark, second, store, "b1")
    out = read_cleaned(spark, store)
    assert out.count() == out.select("unique_id").distinct().count() == clean(housing).count()


def written(store):
    """Rows in each version folder, raw and changed."""
    import pyarrow.dataset as ds

    return {v.name: tuple(ds.dataset(v / part, format="parquet").count_rows() if (v / part).exists() else 0 for part in ("raw", "changes"))
            for v in (store / "versions").iterdir()}


def test_repeated_batch_writes_nothing(spark, odd_dir, tmp_path):
    housing = load(spark, odd_dir, "housing")
    merge_batch(spark, housing, str(tmp_path), "b0")
    before = written(tmp_path)
    merge_batch(spark, housing.limit(300), str(tmp_path), "b1")
    after = written(tmp_path)
    assert [after[v] for v in after if v not in before] in ([], [(0, 0)])
    assert read_cleaned(spark, str(tmp_path)).count() == clean(housing).count()


def test_small_batch_writes_only_rows_of_its_parcels(spark, data_dir, tmp_path):
    housing = load(spark, f"{data_dir}/sf0.01", "housing")
    late = housing.orderBy(F.xxhash64("unique_id")).limit(100).cache()
    early = housing.join(late.select("unique_id"), "unique_id", "left_anti").select(housing.columns)
    merge_batch(spark, early, str(tmp_path), "early")
    before = written(tmp_path)
    merge_batch(spark, late, str(tmp_path), "late")
    (raw, changed), = (n for v, n in written(tmp_path).items() if v not in before)
    of_parcels = housing.join(late.select("parcel_id").distinct(), "parcel_id", "left_semi").count()
    assert raw == 100 and 90 < changed <= of_parcels < 1000
    assert_same(spark_rows(read_cleaned(spark, str(tmp_path))), spark_rows(clean(housing)), "after the small batch")


def test_index_names_only_files_that_can_hold_a_parcel():
    entries = [{"version": "v1", "raw": [["a", 0, 9], ["b", 10, 19]]}, {"version": "v2", "raw": [["c", 5, 12]]}]
    assert inc.files_with(entries, {3}) == ["v1/raw/a"]
    assert inc.files_with(entries, {11, 40}) == ["v1/raw/b", "v2/raw/c"]
    assert inc.files_with(entries, {30}) == []


def test_batches_in_one_pass_equal_single_merges(spark, odd_dir, tmp_path):
    housing = load(spark, odd_dir, "housing").withColumn("batch", F.concat(F.lit("b"), F.pmod(F.xxhash64("unique_id"), F.lit(5))))
    whole, single = str(tmp_path / "whole"), str(tmp_path / "single")
    inc.merge_batches(spark, housing, whole)
    for k in range(5):
        merge_batch(spark, housing.where(F.col("batch") == f"b{k}").drop("batch"), single, f"b{k}")
        if k == 2:
            inc.compact(spark, single)
    feeds = [inc.read_changes(spark, store) for store in (whole, single)]
    assert_same(*(spark_rows(f) for f in feeds), "changes")
    assert {r.change for r in feeds[0].select("change").distinct().collect()} == {"insert", "update", "delete"}
    want = spark_rows(clean(housing.drop("batch")))
    for store in (whole, single):
        assert_same(spark_rows(read_cleaned(spark, store)), want, store)
    inc.merge_batches(spark, housing, single)
    assert committed_batches(spark, single) == [f"b{k}" for k in range(5)]


def test_changes_applied_in_turn_give_the_cleaned_table(spark, odd_dir):
    feed = inc.housing_change_feed(spark, odd_dir)
    table = {}
    for row in sorted(feed.collect(), key=lambda r: r.month):
        assert (row.change == "insert") == (row.unique_id not in table)
        table[row.unique_id] = tuple(row)[2:]
        if row.change == "delete":
            del table[row.unique_id]
    want = clean(load(spark, odd_dir, "housing")).select(feed.columns[2:])
    assert {r[0]: tuple(r) for r in want.collect()} == table


SALES = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in HOUSING) + ", batch_seq long"


def sale(uid, parcel, address, price, deed, batch):
    day = dt.datetime(2020, 1, 5)
    return (uid, parcel, "LAND", address, day, price, deed, "No", None, None, 1.0, None, 1.0, 1.0, 2.0, 1990, 3, 2, 1, batch)


def test_only_linked_parcels_are_compared_batch_by_batch(spark):
    known = [sale(1, "plain", "1 ELM ST, A", 5.0, "d1", None), sale(2, "lacking", None, 5.0, "d2", None),
             sale(3, "other", None, 5.0, "d3", None), sale(9, "copies", "9 ELM ST, A", 5.0, "d9", None)]
    new = [sale(4, "plain", "1 ELM ST, A", 6.0, "d4", 0), sale(5, "lacking", "2 ELM ST, A", 6.0, "d5", 1),
           sale(6, "copies", "9 ELM ST, A", 5.0, "d9", 2), sale(8, None, None, float("nan"), "d8", 0), sale(7, None, None, float("nan"), "d8", 1),
           sale(None, "plain", "1 ELM ST, A", 7.0, "d6", 1), sale(10, "late", "3 ELM ST, A", 7.0, "d7", None)]
    known, new = spark.createDataFrame(known, SALES).drop("batch_seq"), spark.createDataFrame(new, SALES)
    moments = {tuple(r) for r in inc.linked_moments(new.where("batch_seq IS NOT NULL"), known).collect()}
    assert moments == {("lacking", -1), ("lacking", 1), ("copies", -1), ("copies", 2), (None, -1), (None, 0), (None, 1)}
    changes = {(r.batch_seq, r.change, r.unique_id, r.PropertySplitAddress) for r in inc.row_changes(new, known).collect()}
    assert changes == {(0, "insert", 4, "1 ELM ST"), (1, "insert", 5, "2 ELM ST"), (1, "update", 2, "2 ELM ST"),
                       (2, "insert", 6, "9 ELM ST"), (2, "delete", 9, "9 ELM ST"),
                       (0, "insert", 8, None), (1, "insert", 7, None), (1, "delete", 8, None)}


def test_a_removed_sale_can_come_back(spark):
    rows = [sale(1, "p", None, 5.0, "d", 0), sale(10, "p", "B ST, X", 9.0, "e", 0), sale(2, "p", "B ST, X", 5.0, "d", 1),
            sale(11, "p", "A ST, X", 9.0, "f", 2), sale(0, "p", "A ST, X", 5.0, "d", 3), sale(12, "p", "0 ST, X", 9.0, "g", 4)]
    new = spark.createDataFrame(rows, SALES)
    found = inc.row_changes(new, new.drop("batch_seq").limit(0))
    assert sorted((r.batch_seq, r.change, r.unique_id, r.PropertySplitAddress) for r in found.collect()) == [
        (0, "insert", 1, "B ST"), (0, "insert", 10, "B ST"), (2, "insert", 2, "B ST"), (2, "insert", 11, "A ST"), (2, "update", 1, "A ST"),
        (3, "delete", 1, "A ST"), (3, "insert", 0, "A ST"), (4, "insert", 1, "0 ST"), (4, "insert", 12, "0 ST")]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and not re.search("Join .*unique_id", plan)  # states are compared without joining them to themselves

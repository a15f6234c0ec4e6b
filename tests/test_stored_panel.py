"""The stored panel: joins without a shuffle, and a view that later sessions read (the rows are made up)."""

import datetime as dt
import re
import uuid

from pyspark.sql import functions as F

from tests.compare import assert_same, spark_rows
from tidewater.plans import panel
from tidewater.sources import DEATHS, VACCINATIONS, load, read_published


def test_join_of_stored_tables_moves_no_rows(spark, sf001, tmp_path):
    name = f"p{uuid.uuid4().hex}"
    got = panel.stored_panel_coverage(spark, sf001, name, str(tmp_path))
    assert_same(spark_rows(got), spark_rows(panel.rolling_rows(load(spark, sf001, "deaths"), load(spark, sf001, "vaccinations"))), name)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table(f"{name}_deaths").join(spark.table(f"{name}_vaccinations"), panel.KEYS)
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and not re.search(r"\bExchange\b", plan)


def test_another_session_reads_the_view_and_sees_new_rows(spark, tmp_path):
    name, day = f"p{uuid.uuid4().hex}", dt.date(2021, 3, 1)

    def store(day, count):
        deaths = spark.createDataFrame([("X", "Europe", "Utopia", day, 100.0, *[None] * 6)], DEATHS)
        vaccinations = spark.createDataFrame([("X", "Europe", "Utopia", day, count, None, None, None)], VACCINATIONS)
        panel.store_panel(spark, deaths, vaccinations, name, str(tmp_path), 4)

    store(day, "5")
    other = spark.newSession()
    totals = lambda: [r.RollingPeopleVaccinated for r in other.table(f"{name}_coverage").orderBy("date").collect()]
    assert totals() == [5]
    store(day + dt.timedelta(days=1), "7")
    for table in ("deaths", "vaccinations"):  # an open session keeps the file list it has read
        other.catalog.refreshTable(f"{name}_{table}")
    assert totals() == [5, 12]


def test_panel_cleaning_repairs_and_quarantines(spark, tmp_path):
    day = dt.date(2021, 3, 1)
    nan = float("nan")
    deaths = [("X", None, " Utopia ", day, None, nan, 2.0, "1,234", "12.0", None, None),
              ("X", "Europe", "Utopia", day, 100.0, 3.0, 1.0, "12,34", None, None, None)]
    vaccinations = [("X", None, "Utopia", day + dt.timedelta(days=1), "many", "7", None, "")]
    for table, rows, schema in (("deaths", deaths, DEATHS), ("vaccinations", vaccinations, VACCINATIONS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/in/{table}.parquet")
    got = panel.panel_cleaning(spark, f"{tmp_path}/in", f"{tmp_path}/out").orderBy("date").collect()
    assert [tuple(r)[:8] for r in got] == [("Utopia", day, "Europe", 100.0, 3.0, 2.0, 1234, 12),
                                           ("Utopia", day + dt.timedelta(days=1), "Europe", 100.0, None, None, None, None)]
    assert got[1].total_vaccinations == 7 and got[1].new_vaccinations is None
    held = read_published(spark, f"{tmp_path}/out/quarantine").select("table", F.to_json("unreadable").alias("x")).collect()
    assert sorted(map(tuple, held)) == [("deaths", '{"total_deaths":"12,34"}'), ("vaccinations", '{"new_vaccinations":"many","new_tests":""}')]

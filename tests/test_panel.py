"""Panel operators on small hand-built tables (locations and counts are made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.functions import read_count
from tidewater.operators import panel as P
from tidewater.plans import panel as jobs
from tidewater.sources import DEATHS, VACCINATIONS, temp_table

D = dt.date


def deaths_df(spark):
    rows = [
        ("W", "West", "Alpha States", D(2021, 1, 1), 1000.0, 100.0, 100.0, "9", "9"),
        ("W", "West", "Alpha States", D(2021, 1, 2), 1000.0, 400.0, 300.0, "100", "91"),
        ("W", "West", "Alpha States", D(2021, 1, 3), 1000.0, 400.0, 0.0, "100", "0"),
        ("B", "West", "Beta", D(2021, 1, 1), 200.0, 100.0, 100.0, "1", "1"),
        ("G", "East", "Gamma", D(2021, 1, 1), None, None, None, None, None),
        ("X", None, "World", D(2021, 1, 1), 2000.0, 200.0, 200.0, "10", "10"),
    ]
    return spark.createDataFrame([r + (None, None) for r in rows], DEATHS)


def vacc_df(spark):
    rows = [
        ("Alpha States", D(2021, 1, 1), None),
        ("Alpha States", D(2021, 1, 2), "10"),
        ("Alpha States", D(2021, 1, 2), "30"),
        ("Alpha States", D(2021, 1, 3), None),
        ("Beta", D(2021, 1, 1), "50"),
        ("World", D(2021, 1, 1), "50"),
        ("Delta", D(2021, 1, 1), "5"),
    ]
    return spark.createDataFrame([("I", None, loc, d, n, None, None, None) for loc, d, n in rows],
                                 VACCINATIONS)


def test_read_count_rules(spark):
    values = ["12", " 12 ", "+7", "-3", "", "12.0", "1,234", "x1", None, "99999999999999999999"]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "s string")
           .select(read_count("s")).collect()]
    assert got == [12, 12, 7, -3, None, None, None, None, None, None]


def test_coverage_running_total_ties_and_percent(spark):
    rows = jobs.coverage_rows(deaths_df(spark), vacc_df(spark)).orderBy(
        "location", "date", "New_vaccination").collect()
    got = [(r.location, r.date.day, r.New_vaccination, r.RollingPeopleVaccinated,
            r.PercentPopulationVaccinated) for r in rows]
    assert got == [
        ("Alpha States", 1, None, None, None),
        ("Alpha States", 2, "10", 40, 4.0),
        ("Alpha States", 2, "30", 40, 4.0),
        ("Alpha States", 3, None, 40, 4.0),
        ("Beta", 1, "50", 50, 25.0),
    ]


def test_fatality_rate_is_case_insensitive(spark):
    df = deaths_df(spark).withColumn("location", F.upper("location"))
    got = (df.where(F.col("location").ilike("%states%"))
           .select(P.percent(read_count("total_deaths"), "total_cases").alias("p"))
           .orderBy("p").collect())
    assert [r.p for r in got] == [9.0, 25.0, 25.0]


def test_peaks_cast_before_max_and_continent_takes_worst_country(spark):
    d = deaths_df(spark)
    peak = {r.location: (r.c, r.rate) for r in P.peak_rate_by(
        d, ["location", "population"], read_count("total_deaths"), "c", "total_cases",
        "population", "rate").collect()}
    assert peak["Alpha States"] == (100, 40.0)
    assert "World" in peak
    cont = {r.continent: r.n for r in P.peak_by(P.countries(d), ["continent"],
                                                 read_count("total_deaths"), "n").collect()}
    assert cont == {"West": 100, "East": None}


def test_daily_and_grand_totals(spark):
    d = P.countries(deaths_df(spark))
    daily = P.totals(d, read_count("new_deaths"), "new_cases", "deaths", "cases", "pct",
                     by=["date"]).orderBy("date").collect()
    assert [(r.cases, r.deaths) for r in daily] == [(200.0, 10), (300.0, 91), (0.0, 0)]
    assert daily[0].pct == 5.0 and daily[1].pct == pytest.approx(30.333333, 1e-6)
    assert daily[2].pct is None
    grand = P.totals(d, read_count("new_deaths"), "new_cases", "deaths", "cases", "pct").collect()
    assert len(grand) == 1 and (grand[0].cases, grand[0].deaths) == (500.0, 101)
    assert grand[0].pct == pytest.approx(20.2)
    empty = P.totals(d.where(F.lit(False)), read_count("new_deaths"), "new_cases", "deaths",
                     "cases", "pct").collect()
    assert len(empty) == 1 and empty[0].cases is None


def test_unmatched_reasons(spark):
    out = {(r.location, r.date.day, r.reason) for r in P.unmatched_rows(
        vacc_df(spark), deaths_df(spark), ["location", "date"], "location",
        F.col("continent").isNotNull()).collect()}
    assert out == {("World", 1, "aggregate"), ("Delta", 1, "unknown_location")}


def test_view_shows_rows_that_arrive_later(spark, tmp_path):
    deaths_df(spark).write.parquet(f"{tmp_path}/deaths.parquet")
    vacc_df(spark).write.parquet(f"{tmp_path}/vaccinations.parquet")
    assert jobs.vaccination_coverage_view(spark, str(tmp_path)).count() == 5
    more = vacc_df(spark).where(F.col("location") == "Beta")
    more.write.mode("append").parquet(f"{tmp_path}/vaccinations.parquet")
    rows = spark.table("PercentPopulationVaccinated").where("location = 'Beta'").collect()
    assert [r.RollingPeopleVaccinated for r in rows] == [100, 100]


def test_earlier_snapshot_survives_other_jobs(spark, sf001):
    first = jobs.vaccination_coverage_snapshot(spark, sf001)
    rows = first.count()
    jobs.coverage_report(spark, sf001)
    jobs.vaccination_coverage_snapshot(spark, sf001)
    assert first.count() == rows


def test_staging_table_is_typed_and_rerunnable(spark, tmp_path):
    first = jobs.staged_coverage(spark, deaths_df(spark), vacc_df(spark), str(tmp_path / "s"))
    types = dict(first.dtypes)
    assert types["date"] == "timestamp_ntz" and types["population"] == "decimal(18,0)"
    rows = sorted(map(tuple, first.collect()), key=str)
    again = jobs.staged_coverage(spark, deaths_df(spark), vacc_df(spark), str(tmp_path / "s"))
    assert sorted(map(tuple, again.collect()), key=str) == rows


def test_temp_table_rounds_half_away_from_zero(spark, tmp_path):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("v", T.DecimalType(18, 0))])
    df = spark.createDataFrame([(2.5,), (-2.5,), (1.4,)], "v double")
    got = [int(r.v) for r in temp_table(spark, df.select(F.round("v", 0)), "t_round", schema,
                                        str(tmp_path / "t")).orderBy("v").collect()]
    assert got == [-3, 1, 3]


def test_repeated_keys_counts_distinct_rows(spark):
    d = deaths_df(spark)
    dup = d.unionByName(d.where(F.col("location") == "Beta"))
    got = P.repeated_keys(dup, ["location", "date"], "deaths").collect()
    assert [(r.location, r.row_count, r.distinct_rows) for r in got] == [("Beta", 2, 1)]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_plans_stay_in_the_jvm_and_push_filters(spark, sf001):
    plan = _plan(jobs.vaccination_coverage(spark, sf001))
    assert "Python" not in plan and "CartesianProduct" not in plan
    assert "IsNotNull(continent)" in plan
    assert "new_cases_smoothed" not in plan


def test_staging_overflow_is_null(spark, tmp_path):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("v", T.DecimalType(18, 0))])
    df = spark.createDataFrame([(9_000_000_000_000_000_000,), (5,)], "v long")
    got = sorted(r.v is None for r in temp_table(spark, df, "t_over", schema,
                                                  str(tmp_path / "o")).collect())
    assert got == [False, True]


def test_running_total_of_join_equals_total_over_joined_rows(spark):
    left = deaths_df(spark)
    left = P.countries(left.unionByName(left.where(F.col("location") == "Alpha States")))
    right = vacc_df(spark)
    a = P.running_total_of_join(left, right, ["location", "date"], ["location"], "date",
                                read_count("new_vaccinations"), "t")
    joined = P.join_panels(left, right, ["location", "date"]).withColumn(
        "_n", read_count("new_vaccinations"))
    b = P.running_total(joined, ["location"], "date", "_n", "t").drop("_n")
    cols = ["location", "date", "new_vaccinations", "t"]
    assert sorted(map(tuple, a.select(cols).collect()), key=str) == \
        sorted(map(tuple, b.select(cols).collect()), key=str)

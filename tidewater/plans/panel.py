"""Panel jobs over the ``deaths`` and ``vaccinations`` tables.

Each public function takes a session and the folder holding the raw tables
and returns the job's result as a lazy DataFrame.  Shared building blocks
(``rolling_rows`` and friends) take DataFrames so that other jobs, tests and
streaming code can reuse them on any input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import percent, read_count
from tidewater.functions.numbers import read_written_count
from tidewater.operators import panel as P
from tidewater.session import run_dir
from tidewater.sources import append_bucketed, create_view, load, table_path, temp_table, write_table
from tidewater.sources.tables import file_relation, use_utc

KEYS = ["location", "date"]
COUNT_COLUMNS = {
    "deaths": ["total_deaths", "new_deaths"],
    "vaccinations": ["new_vaccinations", "total_vaccinations", "people_vaccinated", "new_tests"],
}
# White space at either end, beyond ASCII too.
OUTER_SPACE = r"^[\x09-\x0D\x20\x{85}\p{Z}]+|[\x09-\x0D\x20\x{85}\p{Z}]+$"
VIEW_NAME = "PercentPopulationVaccinated"
STAGING_NAME = "PercentPopulationVaccinatedStaging"

# Column types of the staging table the coverage rows are materialised into.
STAGING_SCHEMA = T.StructType([
    T.StructField("continent", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("population", T.DecimalType(18, 0)),
    T.StructField("New_vaccination", T.DecimalType(18, 0)),
    T.StructField("RollingPeopleVaccinated", T.DecimalType(18, 0)),
])

# The running vaccination query as stored SQL text for the view.  It names
# its two source tables, so every read of the view resolves them again.  It
# has the same shape as ``rolling_rows``: sums per location and day, a running
# sum over those, joined back to the rows.
ROLLING_VIEW_SQL = r"""
WITH joined AS (
  SELECT d.continent, d.location, d.date, d.population, v.new_vaccinations,
         try_cast(nullif(regexp_extract(v.new_vaccinations, '^\\s*([+-]?[0-9]+)\\s*$', 1), '')
                  AS BIGINT) AS n
  FROM {deaths} d JOIN {vaccinations} v ON d.location = v.location AND d.date = v.date
  WHERE d.continent IS NOT NULL
), daily AS (
  SELECT location, date, SUM(n) AS n FROM joined GROUP BY location, date
), running AS (
  SELECT location, date,
         SUM(n) OVER (PARTITION BY location ORDER BY date
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
  FROM daily
)
SELECT j.continent, j.location, j.date, j.population, j.new_vaccinations,
       r.total AS RollingPeopleVaccinated
FROM joined j JOIN running r ON j.location = r.location AND j.date = r.date
"""


# ---------------------------------------------------------------- building blocks

def rolling_rows(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Country case rows joined to vaccination rows on exact location and date,
    with each location's running vaccination total."""
    left = P.countries(deaths).select("continent", "location", "date", "population")
    right = vaccinations.select("location", "date", "new_vaccinations")
    out = P.running_total_of_join(left, right, KEYS, ["location"], "date",
                                  read_count("new_vaccinations"), "RollingPeopleVaccinated")
    return out.select("continent", "location", "date", "population", "new_vaccinations",
                      "RollingPeopleVaccinated")


def coverage_rows(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Rolling rows with the fifth column named ``New_vaccination`` and the
    running total as a percentage of population."""
    named = rolling_rows(deaths, vaccinations).toDF(
        "continent", "location", "date", "population", "New_vaccination",
        "RollingPeopleVaccinated")
    return named.withColumn("PercentPopulationVaccinated",
                            percent("RollingPeopleVaccinated", "population"))


def staged_coverage(spark: SparkSession, deaths: DataFrame, vaccinations: DataFrame,
                    location: str) -> DataFrame:
    """Coverage rows through the typed, rerunnable staging table, read back
    with the percentage computed from the staged values."""
    rows = rolling_rows(deaths, vaccinations).select(
        "continent", "location", "date", F.round("population", 0).alias("population"),
        read_count("new_vaccinations").alias("New_vaccination"), "RollingPeopleVaccinated")
    staged = temp_table(spark, rows, STAGING_NAME, STAGING_SCHEMA, location)
    return staged.withColumn("PercentPopulationVaccinated",
                             percent("RollingPeopleVaccinated", "population"))


# ---------------------------------------------------------------- jobs

def _tables(spark, folder, *names):
    return [load(spark, folder, n) for n in names]


def country_panel_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every country row of the case panel as stored, by location and date."""
    (deaths,) = _tables(spark, folder, "deaths")
    return P.countries(deaths).orderBy(*KEYS)


def country_panel_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Country rows reduced to location, date, case and death counts and population."""
    (deaths,) = _tables(spark, folder, "deaths")
    return (P.countries(deaths)
            .select("location", "date", "total_cases", "new_cases", "total_deaths", "population")
            .orderBy(*KEYS))


def states_fatality_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Daily deaths as a share of cases for locations whose name contains
    'states' in any letter case (aggregates included)."""
    (deaths,) = _tables(spark, folder, "deaths")
    return (deaths.where(F.col("location").ilike("%states%"))
            .select("location", "date", "total_cases",
                    read_count("total_deaths").alias("total_deaths"))
            .withColumn("DeathPercentage", percent("total_deaths", "total_cases"))
            .orderBy(*KEYS))


def infection_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Daily share of population with a recorded case, for every location."""
    (deaths,) = _tables(spark, folder, "deaths")
    return (deaths.select("location", "date", "total_cases", "population",
                          percent("total_cases", "population").alias("PercentPopulationInfected"))
            .orderBy(*KEYS))


def peak_infection_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Per location and population: largest death count and largest infected share."""
    (deaths,) = _tables(spark, folder, "deaths")
    return (P.peak_rate_by(deaths, ["location", "population"], read_count("total_deaths"),
                           "HighestInfectionCount", "total_cases", "population",
                           "PercentPopulationInfected")
            .orderBy(F.col("PercentPopulationInfected").desc_nulls_last(), "location", "population"))


def peak_deaths_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Highest cumulative death count per country, most deaths first."""
    (deaths,) = _tables(spark, folder, "deaths")
    return (P.peak_by(P.countries(deaths), ["location"], read_count("total_deaths"),
                      "TotalDeathCount")
            .orderBy(F.col("TotalDeathCount").desc_nulls_last(), "location"))


def peak_deaths_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Per continent, the death count of its worst-hit country (not a sum)."""
    (deaths,) = _tables(spark, folder, "deaths")
    return (P.peak_by(P.countries(deaths), ["continent"], read_count("total_deaths"),
                      "TotalDeathCount")
            .orderBy(F.col("TotalDeathCount").desc_nulls_last(), "continent"))


def daily_world_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per date: new cases and new deaths over all countries, and their ratio."""
    (deaths,) = _tables(spark, folder, "deaths")
    return (P.totals(P.countries(deaths), read_count("new_deaths"), "new_cases",
                     "NewDeathsWorldwide", "TotalCasesWorldwide", "DeathPercentage", by=["date"])
            .select("date", "TotalCasesWorldwide", "NewDeathsWorldwide", "DeathPercentage")
            .orderBy("date"))


def grand_world_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One row: new cases and new deaths over all country rows and their ratio."""
    (deaths,) = _tables(spark, folder, "deaths")
    return (P.totals(P.countries(deaths), read_count("new_deaths"), "new_cases",
                     "NewDeathsWorldwide", "TotalCasesWorldwide", "DeathPercentage")
            .select("TotalCasesWorldwide", "NewDeathsWorldwide", "DeathPercentage"))


def rolling_vaccinations(spark: SparkSession, folder: str) -> DataFrame:
    """Country case rows joined to vaccinations with the running vaccination total."""
    deaths, vaccinations = _tables(spark, folder, "deaths", "vaccinations")
    return rolling_rows(deaths, vaccinations).orderBy(*KEYS)


def vaccination_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Running vaccination total with its share of population (flagship)."""
    deaths, vaccinations = _tables(spark, folder, "deaths", "vaccinations")
    return coverage_rows(deaths, vaccinations).orderBy(*KEYS)


def vaccination_coverage_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage rows materialised into the typed staging table and read back."""
    deaths, vaccinations = _tables(spark, folder, "deaths", "vaccinations")
    return staged_coverage(spark, deaths, vaccinations, run_dir(spark, "vaccination_coverage_snapshot"))


def vaccination_coverage_view(spark: SparkSession, folder: str) -> DataFrame:
    """The running vaccination query stored as view ``PercentPopulationVaccinated``.
    The view names the tables' files, so it also shows rows that arrive later."""
    use_utc(spark)
    files = {name: file_relation(table_path(folder, name)) for name in ("deaths", "vaccinations")}
    return create_view(spark, VIEW_NAME, ROLLING_VIEW_SQL.format(**files))


def store_panel(spark: SparkSession, deaths: DataFrame, vaccinations: DataFrame, name: str, location: str,
                buckets: int | None = None) -> DataFrame:
    """Append rows to the stored panel ``name`` and return its coverage view.

    The catalog tables ``<name>_deaths`` and ``<name>_vaccinations`` lie in
    buckets by location and date, so their join moves no rows, and a location
    with many rows is spread over the buckets.  ``<name>_coverage`` is a
    persistent view of the running vaccination query: with a shared catalog
    later sessions can read it, and it shows rows that are appended later; a
    session that has already read the tables must refresh them first."""
    use_utc(spark)
    tables = {"deaths": deaths, "vaccinations": vaccinations}
    for table, rows in tables.items():
        append_bucketed(rows, f"{name}_{table}", KEYS, f"{location}/{table}", buckets)
    return create_view(spark, f"{name}_coverage", ROLLING_VIEW_SQL.format(**{t: f"{name}_{t}" for t in tables}), temporary=False)


def stored_panel_coverage(spark: SparkSession, folder: str, name: str | None = None, location: str | None = None) -> DataFrame:
    """Running vaccination totals read from both panel tables as stored in
    buckets; without ``name`` a new panel is stored."""
    return store_panel(spark, *_tables(spark, folder, "deaths", "vaccinations"), name or f"panel_{uuid.uuid4().hex}",
                       location or run_dir(spark, "stored_panel"))


def clean_panel(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """One row per location and date of either table, with repaired names and
    counts.  Of repeated reports each column keeps its largest value; continent
    and population are those of the location on any date."""
    tables = []
    for table, counts in ((deaths, COUNT_COLUMNS["deaths"]), (vaccinations, COUNT_COLUMNS["vaccinations"])):
        doubles = [f.name for f in table.schema if isinstance(f.dataType, T.DoubleType)]
        tables.append(table.drop("iso_code").withColumns({
            "location": F.regexp_replace("location", OUTER_SPACE, ""), **{c: read_written_count(c) for c in counts},
            **{c: F.when(~F.isnan(c), F.col(c)) for c in doubles}}))
    rows = tables[0].unionByName(tables[1], allowMissingColumns=True)
    values = [c for c in rows.columns if c not in KEYS]
    anywhere = Window.partitionBy("location")
    return (rows.groupBy(*KEYS).agg(*[F.max(c).alias(c) for c in values])
            .withColumns({c: F.max(c).over(anywhere) for c in ("continent", "population")}))


def unreadable_count_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows with a text count that :func:`clean_panel` can't read: the table's
    name, the key, and each such column with its text."""
    bad = F.map_filter(F.create_map(*(x for c in COUNT_COLUMNS[table] for x in (F.lit(c), F.col(c)))),
                       lambda _, text: text.isNotNull() & read_written_count(text).isNull())
    return df.select(F.lit(table).alias("table"), *KEYS, bad.alias("unreadable")).where(F.size("unreadable") > 0)


def panel_cleaning(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Whole panel cleaning job: the clean panel goes to ``<target>/panel``, rows
    with unreadable counts to ``<target>/quarantine``.  A rerun replaces both
    for :func:`read_published`.  Returns the panel read back."""
    deaths, vaccinations = _tables(spark, folder, "deaths", "vaccinations")
    target = target or run_dir(spark, "panel_cleaning")
    write_table(unreadable_count_rows(deaths, "deaths").unionByName(unreadable_count_rows(vaccinations, "vaccinations")),
                f"{target}/quarantine")
    return write_table(clean_panel(deaths, vaccinations).select(
        *KEYS, "continent", "population", "total_cases", "new_cases", "total_deaths", "new_deaths", "new_cases_smoothed",
        "stringency_index", *COUNT_COLUMNS["vaccinations"]), f"{target}/panel")


def case_death_lag(spark: SparkSession, folder: str, longest: int = 60, least_pairs: int = 30) -> DataFrame:
    """Per country, how many days deaths follow cases, and the share of cases
    that end in death at that delay.

    Weekly sums smooth both series.  The lag with the highest correlation
    between cases and the deaths that many days later wins; ties go to the
    shortest.  Lags with fewer than ``least_pairs`` pairs of days don't count."""
    (deaths,) = _tables(spark, folder, "deaths")
    daily = P.countries(deaths).select(*KEYS, "new_cases", "new_deaths").dropDuplicates(KEYS).withColumn("day", F.unix_date("date"))
    by_day = Window.partitionBy("location").orderBy("day")
    week, ahead = by_day.rangeBetween(-6, Window.currentRow), by_day.rangeBetween(Window.currentRow, longest)
    weekly = daily.select("location", "day", F.sum("new_cases").over(week).alias("cases"),
                          F.sum(read_count("new_deaths")).over(week).cast("double").alias("deaths"))
    later = weekly.withColumn("later", F.collect_list(F.struct("day", "deaths")).over(ahead)).select(
        "location", "day", "cases", F.explode("later").alias("then"))
    paired = F.col("cases").isNotNull() & F.col("then.deaths").isNotNull()
    pairs = later.select("location", (F.col("then.day") - F.col("day")).alias("lag"), F.when(paired, F.col("cases")).alias("cases"),
                         F.when(paired, F.col("then.deaths")).alias("deaths"))
    lags = pairs.groupBy("location", "lag").agg(
        F.count("cases").alias("pairs"), F.corr("cases", "deaths").alias("r"), percent(F.sum("deaths"), F.sum("cases")).alias("share"),
        ((F.min("cases") < F.max("cases")) & (F.min("deaths") < F.max("deaths"))).alias("varies"))
    valid = F.col("varies") & (F.col("pairs") >= least_pairs) & F.col("lag").isNotNull()
    best = F.max(F.when(valid, F.struct(F.round("r", 6).alias("r"), (-F.col("lag")).alias("back"), "pairs", "share"))).alias("best")
    return lags.groupBy("location").agg(best).select(
        "location", (-F.col("best.back")).alias("lag_days"), F.col("best.r").alias("correlation"), "best.pairs",
        F.col("best.share").alias("DeathPercentage"))


def coverage_report(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Whole panel job: typed staging table, published coverage table and a
    view over it.  A rerun writes new tables and points the view to them."""
    deaths, vaccinations = _tables(spark, folder, "deaths", "vaccinations")
    staged = staged_coverage(spark, deaths, vaccinations, run_dir(spark, "coverage_report_staging"))
    published = write_table(staged, target or run_dir(spark, "coverage_report"))
    published.createOrReplaceTempView(VIEW_NAME)
    return spark.table(VIEW_NAME)


def peak_coverage_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Highest coverage each country reached, highest first."""
    deaths, vaccinations = _tables(spark, folder, "deaths", "vaccinations")
    rows = coverage_rows(deaths, vaccinations)
    pct = F.col("PercentPopulationVaccinated")
    order = [pct.isNull(), -pct, F.col("population").isNull(), F.col("population"),
             F.col("continent")]
    out = P.max_by_row(rows, ["location"], ["continent", "population"], order, aggs=[
        F.max("RollingPeopleVaccinated").alias("MaxRollingPeopleVaccinated"),
        F.max(pct).alias("MaxPercentPopulationVaccinated"),
    ])
    return (out.select("location", "continent", "population", "MaxRollingPeopleVaccinated",
                       "MaxPercentPopulationVaccinated")
            .orderBy(F.col("MaxPercentPopulationVaccinated").desc_nulls_last(), "location"))


def unmatched_vaccination_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Vaccination rows the coverage join drops, with the reason."""
    deaths, vaccinations = _tables(spark, folder, "deaths", "vaccinations")
    return P.unmatched_rows(vaccinations, deaths.select("location", "date", "continent"),
                            KEYS, "location", F.col("continent").isNotNull())


def panel_repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Location-date keys on more than one row of either panel table."""
    deaths, vaccinations = _tables(spark, folder, "deaths", "vaccinations")
    return P.repeated_keys(deaths, KEYS, "deaths").unionByName(
        P.repeated_keys(vaccinations, KEYS, "vaccinations"))


def malformed_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """NULL, readable and unreadable values per text-count column."""
    deaths, vaccinations = _tables(spark, folder, "deaths", "vaccinations")
    return P.text_count_audit(deaths, "deaths", COUNT_COLUMNS["deaths"]).unionByName(
        P.text_count_audit(vaccinations, "vaccinations", COUNT_COLUMNS["vaccinations"]))


def coverage_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Vaccination coverage per continent and date on which one of its countries
    reports; the others count with their latest total.

    The latest totals are summed through their changes: a country adds what its
    total grew by, and a running sum over the continent's dates gives the rest,
    so no row per country and date is made up."""
    deaths, vaccinations = _tables(spark, folder, "deaths", "vaccinations")
    countries = P.countries(deaths).groupBy("location").agg(
        F.max_by("continent", "date").alias("continent"),
        F.max_by("population", F.when(F.col("population").isNotNull(), F.col("date"))).alias("population"))
    countries = countries.where(F.col("population").isNotNull())
    sizes = countries.groupBy("continent").agg(F.sum("population").alias("population"))
    total = F.col("RollingPeopleVaccinated")
    daily = rolling_rows(deaths, vaccinations).groupBy(*KEYS).agg(F.max(total).alias("total"))
    before = Window.partitionBy("location").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    growth = daily.withColumn("growth", F.col("total") - F.coalesce(F.last("total", True).over(before), F.lit(0)))
    by_date = (growth.join(countries.select("location", "continent"), "location")
               .groupBy("continent", "date").agg(F.sum("growth").alias("growth")))
    so_far = Window.partitionBy("continent").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (by_date.withColumn("RollingPeopleVaccinated", F.sum("growth").over(so_far)).join(sizes, "continent")
            .select("continent", "date", "population", "RollingPeopleVaccinated",
                    percent("RollingPeopleVaccinated", "population").alias("PercentPopulationVaccinated")))


def fatality_by_coverage(spark: SparkSession, folder: str, width: int = 10) -> DataFrame:
    """Cases, deaths and deaths per case of all country days by the country's
    vaccination coverage at the time, in bands of ``width`` percent."""
    deaths, vaccinations = _tables(spark, folder, "deaths", "vaccinations")
    coverage = coverage_rows(deaths, vaccinations).groupBy(*KEYS).agg(F.max("PercentPopulationVaccinated").alias("coverage"))
    days = P.countries(deaths).groupBy(*KEYS).agg(
        F.count("*").alias("rows"), F.sum("new_cases").alias("cases"), F.sum(read_count("new_deaths")).alias("deaths"))
    so_far = Window.partitionBy("location").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = days.join(coverage, KEYS, "left").withColumn("coverage", F.last("coverage", True).over(so_far))
    return (latest.groupBy((F.floor(F.col("coverage") / width) * width).cast("int").alias("coverage_band"))
            .agg(F.sum("rows").alias("country_days"), F.sum("cases").alias("TotalCases"), F.sum("deaths").alias("TotalDeaths"))
            .withColumn("DeathPercentage", percent("TotalDeaths", "TotalCases")))


def rolling_weekly_cases(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Per location and report day: new cases and their average and sum over
    the ``days`` calendar days ending that day (missing days and NULLs are
    skipped), the usual smoothing of a noisy daily series.  Repeated
    location-day rows are copies and count once."""
    (deaths,) = _tables(spark, folder, "deaths")
    daily = deaths.select("location", "date", "new_cases").dropDuplicates(KEYS)
    w = (Window.partitionBy("location").orderBy(F.unix_date("date"))
         .rangeBetween(-(days - 1), Window.currentRow))
    return (daily.withColumns({
        "new_cases_7d_avg": F.avg("new_cases").over(w),
        "new_cases_7d_sum": F.sum("new_cases").over(w)})
        .orderBy(*KEYS))

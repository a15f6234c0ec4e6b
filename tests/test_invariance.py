"""Results do not depend on input row order or partitioning."""

from pyspark.sql import functions as F

from tests.compare import assert_same, spark_rows
from tidewater.plans import housing, panel, trading
from tidewater.sources import load


def _scrambled(df, seed):
    return df.repartition(7).orderBy(F.rand(seed)).repartition(3)


def test_coverage_cleaning_and_bars_ignore_input_order(spark, odd_dir):
    deaths, vacc = load(spark, odd_dir, "deaths"), load(spark, odd_dir, "vaccinations")
    sales, ticks = load(spark, odd_dir, "housing"), load(spark, odd_dir, "ticks")
    pairs = [
        (panel.coverage_rows(deaths, vacc),
         panel.coverage_rows(_scrambled(deaths, 1), _scrambled(vacc, 2))),
        (housing.clean(sales), housing.clean(_scrambled(sales, 3))),
        (trading.live_bar_rows(ticks), trading.live_bar_rows(_scrambled(ticks, 4))),
    ]
    for plain, scrambled in pairs:
        assert_same(spark_rows(scrambled), spark_rows(plain))

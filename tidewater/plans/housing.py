"""Cleaning jobs over the ``housing`` sales table.

The steps follow one fixed order, because the date and fill steps change two
of the de-duplication keys and so create new duplicates:

1. truncate ``sale_date`` to midnight and add ``SaleDateConverted``;
2. fill a missing ``property_address`` from another sale of the same parcel;
3. split the property address at its first comma;
4. split the owner address into street, city and state from the right;
5. recode ``sold_as_vacant`` (Y -> Yes, N -> No);
6. keep the lowest ``unique_id`` of each repeated sale;
7. drop the raw columns and write the cleaned table once.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import cleaning as C
from tidewater.operators.scan import blocked_running
from tidewater.session import run_dir
from tidewater.sources import load, write_table

DATE = "sale_date"
ADDRESS = "property_address"
OWNER = "owner_address"
FLAG = "sold_as_vacant"
ID = "unique_id"
PARCEL = "parcel_id"
SALE_KEYS = [PARCEL, ADDRESS, "sale_price", DATE, "legal_reference"]
PROPERTY_PARTS = ["PropertySplitAddress", "PropertySplitCity"]
OWNER_PARTS = ["OwnerSplitAddress", "OwnerSplitCity", "OwnerSplitState"]
DROPPED = [OWNER, "tax_district", ADDRESS, DATE]


# ---------------------------------------------------------------- building blocks

def repaired(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Steps 1 and 2: dates at midnight and property addresses filled."""
    return C.fill_from_peers(C.standardize_dates(df, DATE, "SaleDateConverted"), PARCEL, ADDRESS, within)


def clean(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Steps 1-7 without the write: one lazy chain the planner can fuse.  Rows
    that differ in the columns ``within`` are cleaned as separate tables."""
    out = repaired(df, within)
    out = C.split_first(out, ADDRESS, PROPERTY_PARTS)
    out = C.split_from_right(out, OWNER, OWNER_PARTS)
    out = C.recode_column(out, FLAG)
    out = C.deduplicate(out, [*SALE_KEYS, *within], ID)
    return C.drop_columns(out, *DROPPED)


# ---------------------------------------------------------------- jobs

def _housing(spark, folder):
    return load(spark, folder, "housing")


def sale_date_standardized(spark: SparkSession, folder: str) -> DataFrame:
    """Sale dates truncated to midnight, plus the day as a date."""
    return C.standardize_dates(_housing(spark, folder), DATE, "SaleDateConverted")


def missing_property_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Sales with no property address, by parcel."""
    return C.missing(_housing(spark, folder), ADDRESS).orderBy(PARCEL, ID)


def address_peer_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale lacking an address paired with every other sale of its parcel."""
    return C.peer_candidates(_housing(spark, folder), PARCEL, ID, ADDRESS)


def fill_property_address(spark: SparkSession, folder: str) -> DataFrame:
    """Missing property addresses filled from the same parcel; all rows kept."""
    return C.fill_from_peers(_housing(spark, folder), PARCEL, ADDRESS)


def split_property_address(spark: SparkSession, folder: str) -> DataFrame:
    """Property address split into street and city at its first comma."""
    df = _housing(spark, folder).select(ID, ADDRESS)
    return C.split_first(df, ADDRESS, PROPERTY_PARTS)


def split_owner_address(spark: SparkSession, folder: str) -> DataFrame:
    """Owner address split into street, city and state from the right."""
    df = _housing(spark, folder).select(ID, OWNER)
    return C.split_from_right(df, OWNER, OWNER_PARTS)


def sold_as_vacant_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sold-as-vacant values with their counts."""
    return C.value_counts(_housing(spark, folder), FLAG)


def recode_sold_as_vacant(spark: SparkSession, folder: str) -> DataFrame:
    """Sold-as-vacant flag normalised to Yes / No where it was Y / N."""
    return C.recode_column(_housing(spark, folder), FLAG)


def sold_as_vacant_counts_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Value counts of the recoded flag, before de-duplication."""
    return C.value_counts(C.recode_column(_housing(spark, folder).select(FLAG), FLAG), FLAG)


def numbered_duplicate_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Copy number of each sale within its group of repeated sales."""
    df = repaired(_housing(spark, folder)).select(ID, *SALE_KEYS)
    return C.number_duplicates(df, SALE_KEYS, ID)


def deduplicate_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired sales with repeats removed; the lowest unique_id survives."""
    return C.deduplicate(repaired(_housing(spark, folder)), SALE_KEYS, ID)


def duplicate_sale_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each group of repeated sales with its surviving and removed ids."""
    df = repaired(_housing(spark, folder)).select(ID, *SALE_KEYS)
    return C.duplicate_groups(df, SALE_KEYS, ID)


def housing_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL count and share for every housing column."""
    return C.null_profile(_housing(spark, folder))


def housing_cleaning(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Whole cleaning job: all steps, one write to a new location, and the
    written table read back."""
    return write_table(clean(_housing(spark, folder)),
                       target or run_dir(spark, "housing_cleaning"))


def sale_price_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned sales per land use and sale year: count, total, average,
    lowest and highest price.  Uses the cleaned rows (repeats removed)."""
    cleaned = clean(_housing(spark, folder))
    return (cleaned.groupBy("land_use", F.year("SaleDateConverted").alias("sale_year"))
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("sale_price").alias("total_price"),
                 F.avg("sale_price").alias("avg_price"), F.min("sale_price").alias("min_price"),
                 F.max("sale_price").alias("max_price"))
            .orderBy("land_use", "sale_year"))


def assessment_ratio_study(spark: SparkSession, folder: str) -> DataFrame:
    """Level and spread of assessed value against sale price, per tax district
    and land use: the median ratio, the mean distance from it in percent, and
    the mean ratio over the ratio of the sums (above 1 when dear property is
    assessed lower).

    Equal ratios are counted first and ranked in blocks, so the exact median
    never needs all sales of a group in one task."""
    usable = [(F.col(c) > 0) & (F.col(c) < float("inf")) for c in ("sale_price", "total_value")]
    sales = deduplicate_sales(spark, folder).where(usable[0] & usable[1])
    each = sales.groupBy(F.struct("tax_district", "land_use").alias("area"), (F.col("total_value") / F.col("sale_price")).alias("ratio")).agg(
        F.count("*").alias("n"), F.sum("total_value").alias("value"), F.sum("sale_price").alias("price"))
    totals = each.groupBy("area").agg(F.sum("n").alias("sales"), (F.sum(F.col("ratio") * F.col("n")) / F.sum("n")).alias("mean"),
                                      (F.sum("value") / F.sum("price")).alias("weighted"))
    ranked = blocked_running(each.select("area", "ratio", "n"), ["area"], ["ratio"], F.floor(F.log2("ratio") * 1024), "n", "rank")
    middle = (F.col("rank") >= F.floor((F.col("sales") + 1) / 2)) & (F.col("rank") - F.col("n") <= F.floor(F.col("sales") / 2))
    medians = ranked.join(totals, "area").where(middle).groupBy("area", "sales", "mean", "weighted").agg(F.avg("ratio").alias("median_ratio"))
    away = F.sum(F.abs(F.col("ratio") - F.col("median_ratio")) * F.col("n"))
    return (each.join(medians, "area").groupBy("area", "sales", "median_ratio", "mean", "weighted").agg(away.alias("away"))
            .select("area.tax_district", "area.land_use", "sales", "median_ratio",
                    (100 * F.col("away") / F.col("sales") / F.col("median_ratio")).alias("dispersion"),
                    (F.col("mean") / F.col("weighted")).alias("price_related_differential")))


def _price_levels(pairs: pd.DataFrame) -> pd.DataFrame:
    """Least-squares price index from totals per pair of quarters (``before``,
    ``quarter``, ``pairs``, ``growth``: the sum of log price ratios)."""
    quarters = np.unique(pairs[["before", "quarter"]].to_numpy().ravel())
    a, b = (np.searchsorted(quarters, pairs[c].to_numpy()) for c in ("before", "quarter"))
    weight, growth = pairs["pairs"].to_numpy(float), pairs["growth"].to_numpy()
    n = len(quarters)
    links, right = np.zeros((n, n)), np.zeros(n)
    np.add.at(links, (a, b), weight)
    links += links.T
    np.fill_diagonal(links, 0)
    moved = a != b
    np.add.at(right, b[moved], growth[moved])
    np.add.at(right, a[moved], -growth[moved])
    linked = np.arange(n) == 0
    while (wider := linked | (links[linked] > 0).any(axis=0)).sum() > linked.sum():
        linked = wider
    rest = np.flatnonzero(linked)[1:]
    level = np.where(linked, 0.0, np.nan)
    normal = np.diag(links.sum(axis=1)) - links
    level[rest] = np.linalg.solve(normal[np.ix_(rest, rest)], right[rest])
    sales = np.bincount(b, weight, n).astype(np.int64)
    index = pd.Series(100 * np.exp(level)).astype(object).where(linked, None)
    return pd.DataFrame({"quarter": quarters, "repeat_sales": sales, "price_index": index})


def house_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly price index from parcels sold more than once (100 in the first
    quarter), so that a changing mix of properties doesn't move it.

    Spark pairs the sales and adds them up per pair of quarters.  Those totals,
    whose number depends on the years covered and not on the sales, give the
    levels in one small least-squares problem.  A quarter that no chain of
    repeat sales links to the first one has no index."""
    price = F.col("sale_price")
    sales = clean(_housing(spark, folder)).where((price > 0) & (price < float("inf")))
    series = Window.partitionBy(PARCEL).orderBy("SaleDateConverted", ID)
    quarter = F.trunc("SaleDateConverted", "quarter")
    pairs = sales.select(quarter.alias("quarter"), F.lag(quarter).over(series).alias("before"),
                         F.log(price / F.lag(price).over(series)).alias("growth")).where("before IS NOT NULL")
    totals = pairs.groupBy("before", "quarter").agg(F.count("*").alias("pairs"), F.sum("growth").alias("growth"))
    return totals.groupBy().applyInPandas(_price_levels, "quarter date, repeat_sales bigint, price_index double")

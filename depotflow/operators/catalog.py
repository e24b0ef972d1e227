"""Product catalogue, unit locations, godown assignments, users and master lookups.

The catalogue, godown and user tables are small reference tables; the one
fact-sized input here is the stock table rebuilt from the scan ledger, which
is aggregated per product before it meets the catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.operators.inventory import barcode_current_location_from
from depotflow.sources.tables import Tables, load_tables

DEFAULT_BASE_URL = "https://files.example.test"
PRODUCT_COLUMNS = ("product_code", "picture_url", "product_name", "product_category", "product_primary_unit",
                   "product_secondary_unit", "price_per_unit", "unit_relation_pri_sec", "sort_order")


def product_catalog_from(t: Tables, base_url: str = DEFAULT_BASE_URL, category: str | None = None) -> DataFrame:
    """Products with a category, picture path turned into a full address ('' when none).

    ``category`` limits the list to one category; empty or None means all.
    """
    cat = F.col("product_category")
    products = t.products.filter(cat.isNotNull() & (cat != ""))
    if category:
        products = products.filter(cat == category)
    picture = F.col("product_picture")
    url = (F.when(picture.isNull() | (picture == ""), F.lit(""))
           .otherwise(F.concat(F.lit(base_url.rstrip("/") + "/"), picture)))
    return products.withColumn("picture_url", url).select(*PRODUCT_COLUMNS)


def product_stock_locations_from(t: Tables, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Each catalogue product with its physical units and where each was last scanned.

    Units are ordered by barcode; a product without units gets NULL, not an
    empty list. ``product_stock_units`` gives the same data flat, one row per
    unit, for consumers that do not want one array per product.
    """
    units = (barcode_current_location_from(t)
             .groupBy("product_code")
             .agg(F.count(F.lit(1)).alias("unit_count"),
                  F.array_sort(F.collect_list(F.struct("barcode_id", "current_godown"))).alias("units")))
    return (product_catalog_from(t, base_url).select("product_code", "product_name")
            .join(units, "product_code", "left")
            .select("product_code", "product_name",
                    F.coalesce("unit_count", F.lit(0)).cast("bigint").alias("unit_count"), "units"))


def product_stock_units_from(t: Tables, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """One row per catalogue product and physical unit, with the unit's current godown."""
    catalog = product_catalog_from(t, base_url).select("product_code", "product_name")
    units = barcode_current_location_from(t).select("product_code", "barcode_id", "current_godown")
    return catalog.join(units, "product_code")


def user_godown_list_from(t: Tables) -> DataFrame:
    """Godown assignments with godown details; unknown godowns drop out, repeats repeat."""
    return (t.user_godowns.join(t.godowns, "godown_id")
            .select("mobile_number", "godown_id", "godown_name", "godown_type", "sort_order", "is_active"))


def user_list_from(t: Tables) -> DataFrame:
    """Every user with mobile, name and role text as stored."""
    return t.users.select("mobile_number", "user_name", "user_type")


def master_list(t: Tables, list_name: str) -> DataFrame:
    """The entries of one of the short lists that people maintain: category, region, unit or moulder."""
    return t.master_lists.filter(F.col("list_name") == list_name)


def category_list_from(t: Tables) -> DataFrame:
    """Every product category with its name, display order and active flag, also those without products."""
    return master_list(t, "category").select(F.col("entry_id").alias("category_id"), F.col("name").alias("category_name"),
                                             "sort_order", "is_active")


def unit_lookup_from(t: Tables, names: DataFrame) -> DataFrame:
    """Units of measure whose name is in ``names`` (column ``unit_name``), compared exactly, with their friendly names."""
    units = master_list(t, "unit").select(F.col("entry_id").alias("unit_name"), F.col("name").alias("unit_friendly_name"), "is_active")
    return units.join(names.select("unit_name"), "unit_name", "left_semi")


def moulder_lookup_from(t: Tables, ids: DataFrame) -> DataFrame:
    """Manufacturers (moulders) whose id is in ``ids`` (column ``moulder_id``)."""
    moulders = master_list(t, "moulder").select(F.col("entry_id").alias("moulder_id"), F.col("name").alias("moulder_name"),
                                                F.col("keyphrase").alias("moulder_keyphrase"), "is_active")
    return moulders.join(ids.select("moulder_id"), "moulder_id", "left_semi")


def region_label(region: str = "region", state: str = "state") -> Column:
    """'<region> - <state>'; an unknown state reads 'None'."""
    return F.concat(F.col(region), F.lit(" - "), F.coalesce(F.col(state), F.lit("None")))


def region_list_from(t: Tables) -> DataFrame:
    """Every region with its name, state and label."""
    regions = master_list(t, "region").select("region_id", F.col("name").alias("region"), "state")
    return regions.withColumn("region_name", region_label())


def user_product_codes_from(t: Tables) -> DataFrame:
    """Per user, the product codes they may see, empty codes dropped; a user with none but empty codes gets an empty list."""
    code = F.when(F.col("product_code") == "", F.lit(None)).otherwise(F.col("product_code"))
    users = t.users.select(F.col("mobile_number").alias("user_mobile"))
    return (t.user_products.join(users, "user_mobile", "left_semi")
            .groupBy("user_mobile")
            .agg(F.array_sort(F.collect_list(code)).alias("product_codes")))


# Entry points over stored tables.

def product_catalog(spark: SparkSession, location: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    return product_catalog_from(load_tables(spark, location), base_url)


def product_stock_locations(spark: SparkSession, location: str) -> DataFrame:
    return product_stock_locations_from(load_tables(spark, location))


def user_godown_list(spark: SparkSession, location: str) -> DataFrame:
    return user_godown_list_from(load_tables(spark, location))


def user_list(spark: SparkSession, location: str) -> DataFrame:
    return user_list_from(load_tables(spark, location))


def category_list(spark: SparkSession, location: str) -> DataFrame:
    return category_list_from(load_tables(spark, location))


def region_list(spark: SparkSession, location: str) -> DataFrame:
    return region_list_from(load_tables(spark, location))


def product_stock_units(spark: SparkSession, location: str) -> DataFrame:
    return product_stock_units_from(load_tables(spark, location))


def unit_lookup(spark: SparkSession, location: str) -> DataFrame:
    """The units of measure that products are sold in. A unit missing from the list has no row."""
    t = load_tables(spark, location)
    used = F.explode(F.array("product_primary_unit", "product_secondary_unit"))
    return unit_lookup_from(t, t.products.select(used.alias("unit_name")))


def moulder_lookup(spark: SparkSession, location: str) -> DataFrame:
    """The manufacturers of the registered units."""
    t = load_tables(spark, location)
    return moulder_lookup_from(t, t.stock_units)


def user_product_codes(spark: SparkSession, location: str) -> DataFrame:
    return user_product_codes_from(load_tables(spark, location))

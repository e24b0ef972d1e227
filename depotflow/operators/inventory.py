"""Stock ledger validation, scan counts, expected stock, unit locations and variance.

Every physical unit carries a barcode; each scan is a row of the movement
ledger. All reports here come from one pass over the ledger: a conditional
aggregate per (godown, product) replaces separate inward and outward scans,
and partial aggregation before the shuffle absorbs hot products and godowns.
The product table is small and fixed, so it is joined after aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.domain import count_where
from depotflow.sources.tables import Tables, load_tables

REQUIRED_SCAN_FIELDS = ("godown_id", "product_code", "barcode_id", "movement_type")
INWARD = "inward"
OUTWARD = "outward"
DEFAULT_AS_OF = "2027-01-01 00:00:00"


def missing_scan_field(prefix: str = "") -> Column:
    """Name of the first required scan field that is NULL, else NULL."""
    return F.coalesce(*[F.when(F.col(prefix + c).isNull(), F.lit(c)) for c in REQUIRED_SCAN_FIELDS])


def validated_scans(scans: DataFrame) -> DataFrame:
    """Scans with ``batch_id`` normalised ('' becomes NULL) and ``missing_field`` set on rejects."""
    return (scans.withColumn("batch_id", F.when(F.col("batch_id") == "", F.lit(None))
                             .otherwise(F.col("batch_id")))
            .withColumn("missing_field", missing_scan_field()))


def stock_ledger_ingest_from(t: Tables) -> DataFrame:
    """Accepted scans of the raw feed: every required field present, empty batch id as NULL."""
    return (validated_scans(t.stock_movement).filter(F.col("missing_field").isNull())
            .drop("missing_field"))


def stock_ledger_rejects_from(t: Tables) -> DataFrame:
    """Quarantined scans with the name of the first missing required field."""
    return validated_scans(t.stock_movement).filter(F.col("missing_field").isNotNull())


def direction(column: str = "movement_type") -> Column:
    """Scan direction: movement type lower-cased and trimmed."""
    return F.lower(F.trim(F.col(column)))


def counted_scans(t: Tables, godown: str | None = None) -> DataFrame:
    """Accepted scans whose direction is inward or outward, with that direction.

    ``godown`` limits the scans to one godown; the filter reaches the scan.
    """
    scans = t.stock_movement
    if godown:
        scans = scans.filter(F.col("godown_id") == godown)
    return (validated_scans(scans).filter(F.col("missing_field").isNull()).drop("missing_field")
            .withColumn("direction", direction())
            .filter(F.col("direction").isin(INWARD, OUTWARD)))


def categorised_products(t: Tables, category: str | None = None) -> DataFrame:
    """Products with a non-empty category (or of ``category``): code, name and category id."""
    products = t.products.filter(F.col("product_category").isNotNull() & (F.col("product_category") != ""))
    if category:
        products = products.filter(F.col("product_category") == category)
    return products.select("product_code", "product_name", F.col("product_category").alias("category_id"))


def stock_movement_counts_from(t: Tables, godown: str | None = None, category: str | None = None) -> DataFrame:
    """Inward and outward scan rows per godown, category and product, optionally for one godown or category."""
    counts = (counted_scans(t, godown).groupBy("godown_id", "product_code", "direction")
              .agg(F.count(F.lit(1)).alias("product_count")))
    return (counts.join(categorised_products(t, category), "product_code")
            .select("godown_id", "category_id", "product_code", "product_name",
                    F.col("direction").alias("movement_type"), "product_count"))


def direction_counts(scans: DataFrame) -> DataFrame:
    """Inward and outward counts per (godown, product) in one aggregate."""
    d = F.col("direction")
    return (scans.groupBy("godown_id", "product_code")
            .agg(count_where(d == INWARD).alias("inward"), count_where(d == OUTWARD).alias("outward")))


def expected_count(inward: Column, outward: Column) -> Column:
    """Inward minus outward when both occur, else whichever count exists (kept positive)."""
    return (F.when((inward > 0) & (outward > 0), inward - outward)
            .when(inward > 0, inward).otherwise(outward))


def expected_stock_from(t: Tables, godown: str | None = None, category: str | None = None) -> DataFrame:
    """Expected units per godown and product from the scan ledger, optionally for one godown or category."""
    counts = direction_counts(counted_scans(t, godown))
    return (counts.join(categorised_products(t, category), "product_code")
            .select("godown_id", "category_id", "product_code", "product_name",
                    expected_count(F.col("inward"), F.col("outward")).cast("bigint").alias("product_count")))


def barcode_current_location_from(t: Tables) -> DataFrame:
    """The physical stock table: each barcode's last counted scan and whether it is in stock.

    The last scan has the greatest scan time, ties broken by the greater
    record id; arrival order alone is not time order.
    """
    last = F.max(F.struct("datetime_timestamp", "record_id", "godown_id", "product_code", "direction"))
    per_unit = (counted_scans(t).groupBy("barcode_id")
                .agg(last.alias("last"), F.count(F.lit(1)).alias("scan_count")))
    return per_unit.select(
        "barcode_id",
        F.col("last.product_code").alias("product_code"),
        F.col("last.godown_id").alias("current_godown"),
        F.col("last.direction").alias("last_movement"),
        (F.col("last.direction") == INWARD).alias("in_stock"),
        F.col("last.datetime_timestamp").alias("last_seen"),
        "scan_count")


def signed_text(value: Column) -> Column:
    """'-3', '+3' or '0'."""
    return (F.when(value > 0, F.concat(F.lit("+"), value.cast("string")))
            .otherwise(value.cast("string")))


def stock_variance_from(t: Tables) -> DataFrame:
    """Expected stock beside units present by barcode, per godown and product, with signed variance."""
    present = (barcode_current_location_from(t).filter(F.col("in_stock"))
               .groupBy(F.col("current_godown").alias("godown_id"), "product_code")
               .agg(F.count(F.lit(1)).alias("actual_count")))
    expected = expected_stock_from(t).select("godown_id", "product_code",
                                             F.col("product_count").alias("expected_count"))
    actual = F.coalesce(F.col("actual_count"), F.lit(0)).cast("bigint")
    return (expected.join(present, ["godown_id", "product_code"], "left")
            .select("godown_id", "product_code", "expected_count", actual.alias("actual_count"),
                    signed_text(actual - F.col("expected_count")).alias("variance")))


def latest_variance_per_product(submissions: DataFrame, as_of: str) -> DataFrame:
    """The variance snapshot: per product, the submission of the greatest godown id.

    Submissions arrive in ascending godown order and the snapshot is keyed by
    product alone, so the last godown overwrites the others.
    """
    latest = F.max_by(F.struct("expected_count", "actual_count", "variance", "godown_id"), F.col("godown_id"))
    return (submissions.groupBy("product_code").agg(latest.alias("v"))
            .select("product_code", "v.expected_count", "v.actual_count", "v.variance",
                    F.col("v.godown_id").alias("source_godown"),
                    F.lit(as_of).cast("timestamp_ntz").alias("datetime_timestamp")))


def upsert_stock_variance_from(t: Tables, as_of: str = DEFAULT_AS_OF,
                               existing: DataFrame | None = None) -> DataFrame:
    """Apply this reconciliation's submissions to the per-product variance snapshot.

    Products submitted now take the new values; products absent from this
    submission keep their existing row. Applying the same submissions twice
    gives the same snapshot.
    """
    from depotflow.sources.snapshots import upsert_latest

    changes = latest_variance_per_product(stock_variance_from(t), as_of)
    if existing is None:
        return changes
    return upsert_latest(existing, changes, keys=["product_code"])


# Entry points over stored tables.

def stock_ledger_ingest(spark: SparkSession, location: str) -> DataFrame:
    return stock_ledger_ingest_from(load_tables(spark, location))


def stock_movement_counts(spark: SparkSession, location: str) -> DataFrame:
    return stock_movement_counts_from(load_tables(spark, location))


def expected_stock(spark: SparkSession, location: str) -> DataFrame:
    return expected_stock_from(load_tables(spark, location))


def barcode_current_location(spark: SparkSession, location: str) -> DataFrame:
    return barcode_current_location_from(load_tables(spark, location))


def stock_variance(spark: SparkSession, location: str) -> DataFrame:
    return stock_variance_from(load_tables(spark, location))


def upsert_stock_variance(spark: SparkSession, location: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return upsert_stock_variance_from(load_tables(spark, location), as_of)


def located_units(t: Tables) -> DataFrame:
    """The registered units with their product and place, as last scanned.

    The sell date is that of the last scan if it moved the unit out. A unit that
    was never scanned has neither product nor place.
    """
    units = t.stock_units.join(barcode_current_location_from(t), "barcode_id", "left")
    return units.select("barcode_id", "lot_code", "series_number", "product_code", "moulder_id", "date_of_print", "date_of_manufacture",
                        F.when(~F.col("in_stock"), F.to_date("last_seen")).alias("date_of_sell"),
                        "current_godown", F.col("last_seen").alias("date_time_last_update"))


LOOKUP_KEYS = ["product_code", "moulder_id", "current_godown"]


def stock_lookup_from(t: Tables, keys: DataFrame) -> DataFrame:
    """Registered units of a product and manufacturer that are in a godown.

    ``keys`` holds the wanted ``product_code``, ``moulder_id`` and
    ``current_godown``; a NULL in any of them matches nothing.
    """
    units = located_units(t)
    return units.join(keys.select(*LOOKUP_KEYS), LOOKUP_KEYS, "left_semi").select(*units.columns)


def stock_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Every unit that can be looked up, as its product, manufacturer and godown are known."""
    return located_units(load_tables(spark, location)).dropna(subset=LOOKUP_KEYS)

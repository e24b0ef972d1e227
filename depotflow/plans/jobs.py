"""Batch jobs: each reads tables at ``location`` and publishes results under ``root``.

Every job writes new versions through ``sources.snapshots`` (or the lifecycle
store), so a job that stops half way publishes nothing and a re-run replaces
rather than duplicates its output. Output folders are created by the job;
nothing outside them is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.operators import audit, inventory, lifecycle
from depotflow.session import materialize, read_if_exists, scratch_root
from depotflow.sources.schemas import DOMAIN_TABLES
from depotflow.sources.keyed_tables import KeyedTable
from depotflow.sources.snapshots import read_current, write_snapshot
from depotflow.sources.tables import Tables, check_stored_schema, load_tables
from depotflow.streaming.lifecycle_stream import LifecycleStore, current_state, publish_results, stored_counts


def table_quality(t: Tables, names: list[str] | None = None) -> DataFrame:
    """Per table: rows, rows with a NULL key (first column) and rows repeating an earlier key."""
    stats = []
    for name in names or list(DOMAIN_TABLES):
        df = t.get(name)
        key = df.columns[0]
        stats.append(df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col(key).isNull()).alias("null_keys"),
            (F.count(key) - F.count_distinct(key)).alias("repeated_keys")))
    result = stats[0]
    for s in stats[1:]:
        result = result.unionByName(s)
    return result


def ingest_domain_tables_from(t: Tables) -> DataFrame:
    """Row counts and key problems of every domain table, read with its declared schema.

    Repeated rows of the tables that may hold them (command and call logs,
    assignment bridges) are counted like any other repeat, not treated as errors.
    """
    return table_quality(t)


def ingest_domain_tables(spark: SparkSession, location: str) -> DataFrame:
    """Check every stored table against its declared schema, then report its quality."""
    for name in DOMAIN_TABLES:
        check_stored_schema(spark, f"{location.rstrip('/')}/{name}.parquet", name)
    return ingest_domain_tables_from(load_tables(spark, location))


def publish_domain_tables(spark: SparkSession, location: str, warehouse: str | None = None) -> DataFrame:
    """Load every table with its declared schema, publish it under ``warehouse``, and report quality.

    A stored table whose columns or types differ from its declaration fails
    the load before anything is written. Order tables are clustered by
    order id, so later per-order jobs read co-located rows.
    """
    warehouse = warehouse or scratch_root(spark, "warehouse")
    report = ingest_domain_tables(spark, location)
    t = load_tables(spark, location)
    for name in DOMAIN_TABLES:
        df = t.get(name)
        if "order_id" in df.columns and name != "order_commands":
            df = df.repartition("order_id").sortWithinPartitions("order_id")
        write_snapshot(df, warehouse, name, note=f"loaded from {location}")
    return report


def stock_ledger_job(spark: SparkSession, location: str, root: str) -> DataFrame:
    """Validate the scan feed: append accepted scans to the ledger, quarantine the rest.

    Scans that an earlier run stored are left out, so a re-run adds nothing.
    """
    t = load_tables(spark, location)
    accepted = inventory.stock_ledger_ingest_from(t)
    _append_new(accepted, f"{root.rstrip('/')}/stock_ledger", "record_id")
    _append_new(inventory.stock_ledger_rejects_from(t), f"{root.rstrip('/')}/stock_ledger_quarantine", "record_id")
    return accepted


def _append_new(rows: DataFrame, path: str, key: str) -> None:
    """Append the rows whose ``key`` isn't stored under ``path`` yet."""
    stored = read_if_exists(lambda: rows.sparkSession.read.schema(rows.schema).parquet(path))
    if stored is not None:
        rows = rows.join(stored.select(key), key, "left_anti").select(*rows.columns)
    rows.write.mode("append").parquet(path)


def stock_snapshot_job(spark: SparkSession, location: str, root: str) -> str:
    """Publish the physical stock table rebuilt from the scan ledger."""
    return write_snapshot(inventory.barcode_current_location_from(load_tables(spark, location)), root, "stock")


def stock_variance_job(spark: SparkSession, location: str, root: str, as_of: str) -> str:
    """Apply this reconciliation to the published variance snapshot by keyed upsert."""
    existing = read_current(spark, root, "stock_variance")
    snapshot = inventory.upsert_stock_variance_from(load_tables(spark, location), as_of, existing)
    return write_snapshot(snapshot, root, "stock_variance")


def audit_log_job(spark: SparkSession, location: str, root: str) -> str:
    """Build the audit log from captured calls and publish it partitioned by ``created_date``.

    Each run publishes a complete new version, so a re-run replaces the log.
    """
    log = audit.audit_log_build_from(load_tables(spark, location))
    return write_snapshot(log, root, "api_logs", partition_by=["created_date"], look_up_by="log_id")


def published_sessions(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, "user_sessions", ["session_id"])


def published_devices(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, "user_devices", ["mobile_number"])


def sessions_job(spark: SparkSession, location: str, root: str) -> list[int]:
    """Bring the published sessions up to date; only new and changed ones are written."""
    return published_sessions(spark, root).refresh(audit.session_state_from(load_tables(spark, location)))


def device_job(spark: SparkSession, location: str, root: str) -> list[int]:
    """Bring each user's published push device up to date; only new and changed ones are written."""
    return published_devices(spark, root).refresh(audit.device_registry_from(load_tables(spark, location)))


def command_intake_job(spark: SparkSession, location: str, root: str) -> DataFrame:
    """Split the raw command log into valid commands and a quarantine with reasons."""
    checked = materialize(lifecycle.command_intake(load_tables(spark, location).order_commands))
    _append_new(checked.filter(F.col("reason").isNotNull()), f"{root.rstrip('/')}/order_commands_quarantine", "seq")
    valid = checked.filter(F.col("reason").isNull()).drop("reason")
    write_snapshot(valid, root, "order_commands_valid")
    return checked


def order_replay_job(spark: SparkSession, location: str, root: str) -> DataFrame:
    """Apply the whole command log and publish the resulting order tables.

    Commands already applied by an earlier run are skipped, so a re-run after
    a stop neither skips nor repeats a command. The batch's results (changed
    orders and lines, outcomes with reasons, timeline rows, new orders and
    lines, shipments, attachments and the notification outbox) are published
    together; full snapshots of order_headers and order_items, new orders and
    lines appended, follow once the batch is published.
    """
    t = load_tables(spark, location)
    store = LifecycleStore(spark, f"{root.rstrip('/')}/lifecycle")
    commands, applied = t.order_commands, store.part("outcomes")
    if applied is not None:
        commands = commands.join(applied.select("seq"), "seq", "left_anti")
    judged, final = lifecycle.apply_commands(t, commands, current_state(t, store))
    touched = judged.filter("accepted").select("order_id").distinct()
    publish_results(t, store, judged, final.orders.join(touched, "order_id", "left_semi"), final.lines.join(touched, "order_id", "left_semi"),
                    store.next_batch(), stored_counts(t), audit.device_registry_from(t))
    state = current_state(t, store)
    write_snapshot(state.orders.unionByName(store.part("new_orders").select(*state.orders.columns)), root, "order_headers")
    write_snapshot(state.lines.unionByName(store.part("new_lines").select(*state.lines.columns)), root, "order_items")
    return state.orders.select(*lifecycle.REPLAY_COLUMNS)


ORDER_KEYED_TABLES = ("order_headers", "order_items", "order_timeline")


def publish_bucketed_order_tables(spark: SparkSession, location: str, root: str, prefix: str = "depotflow",
                                  buckets: int | None = None) -> dict[str, str]:
    """Publish the order-keyed tables as catalog tables bucketed and sorted by ``order_id``.

    Joins and aggregations on ``order_id`` between these tables then read
    co-located buckets and skip the shuffle. Each table is an external table
    under ``root``; returns table name -> catalog name.
    """
    t = load_tables(spark, location)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = {}
    for name in ORDER_KEYED_TABLES:
        qualified = f"{prefix}_{name}"
        (t.get(name).write.bucketBy(n, "order_id").sortBy("order_id")
         .option("path", f"{root.rstrip('/')}/{name}").mode("errorifexists").saveAsTable(qualified))
        names[name] = qualified
    return names


def catalog_tables(spark: SparkSession, location: str, names: dict[str, str]) -> Tables:
    """Tables where the named ones come from the catalog (e.g. bucketed) and the rest from ``location``."""
    frames = {name: spark.table(qualified).select(*DOMAIN_TABLES[name].fieldNames())
              for name, qualified in names.items()}
    return load_tables(spark, location).with_frames(**frames)

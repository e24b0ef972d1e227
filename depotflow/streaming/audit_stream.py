"""The audit log built continuously as captured calls arrive.

Retried deliveries share a seq. The state store remembers every seq that was
logged, so a repeated one is found without reading the log again. Spark's file
sink commits each batch as a whole and once, also if it has to run again.

Users are attributed when the log is read: sessions are rebuilt from the
login and logout calls in the log itself, so a late call is attributed by its
own capture time against every session known so far, and the final log equals
the batch build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.operators.audit import audit_rows, is_logged, logged_calls, sessions_from_events
from depotflow.session import scratch_root
from depotflow.sources.schemas import HTTP_EXCHANGES
from depotflow.sources.tables import load_tables
from depotflow.streaming import file_stream, start_stream

#: Calls of one day with seqs in a range of this size are written by one task.
FILE_CALLS = 1_000_000


def start_audit_log_stream(spark: SparkSession, calls_folder: str, sink: str, checkpoint: str,
                           pattern: str | None = None, files_per_batch: int | None = None,
                           available_now: bool = True):
    """Start the stream of logged calls into ``sink``, one folder per day; returns the StreamingQuery."""
    calls = file_stream(spark, calls_folder, HTTP_EXCHANGES, pattern, files_per_batch).filter(is_logged())
    rows = logged_calls(calls.dropDuplicates(["seq"]))
    rows = rows.repartition("created_date", F.floor(F.col("seq") / FILE_CALLS))
    writer = (rows.writeStream.format("parquet").partitionBy("created_date")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return start_stream(spark, writer, available_now)


def read_audit_log(spark: SparkSession, sink: str, users: DataFrame) -> DataFrame:
    """The audit log as of now: logged rows attributed through the sessions they contain."""
    logged = spark.read.parquet(sink)
    sessions = sessions_from_events(logged.select("seq", "captured_at", "login_session_id", "login_mobile",
                                                  "device_token", "logout_session_id"))
    return audit_rows(logged, sessions, users)


def audit_log_stream(spark: SparkSession, location: str) -> DataFrame:
    """Run the captured-call stream over ``location`` to completion and return the audit log."""
    root = scratch_root(spark, "audit_log_stream")
    query = start_audit_log_stream(spark, location, f"{root}/log", f"{root}/checkpoint",
                                   pattern="http_exchanges.parquet")
    query.awaitTermination()
    return read_audit_log(spark, f"{root}/log", load_tables(spark, location).users)

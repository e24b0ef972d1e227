"""Typed readers for request files and for tables held in a relational database.

Requests arrive as JSON lines. They are parsed with a declared schema and
PERMISSIVE mode, so a malformed line never fails the job: it lands in the
rejects with its raw text, as does a request missing a required field.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from depotflow.sources.schemas import DOMAIN_TABLES

CORRUPT = "_corrupt_record"


def read_json_requests(spark: SparkSession, path: str, schema: StructType,
                       required: list[str]) -> tuple[DataFrame, DataFrame]:
    """Requests parsed with ``schema``; returns (requests, rejects with ``reason`` and ``raw``).

    A line that is not valid JSON for the schema is rejected as 'malformed';
    a request with a NULL required field as 'missing <field>'.
    """
    with_corrupt = StructType(schema.fields + [StructField(CORRUPT, StringType(), True)])
    parsed = (spark.read.schema(with_corrupt).option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", CORRUPT).json(path))
    missing = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in required]) \
        if required else F.lit(None).cast("string")
    reason = F.when(F.col(CORRUPT).isNotNull(), F.lit("malformed")).otherwise(missing)
    judged = parsed.withColumn("reason", reason)
    requests = judged.filter(F.col("reason").isNull()).drop("reason", CORRUPT)
    rejects = judged.filter(F.col("reason").isNotNull()).select(
        "reason", F.coalesce(F.col(CORRUPT), F.to_json(F.struct(*schema.fieldNames()))).alias("raw"))
    return requests, rejects


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A domain table read from a database, split into ranges of a numeric column, cast to its declared schema.

    With ``partition_column`` the read runs as ``num_partitions`` parallel
    range queries; without it, as a single query.
    """
    if partition_column:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                             upperBound=upper_bound, numPartitions=num_partitions, properties=properties)
    else:
        df = spark.read.jdbc(url, table, properties=properties)
    schema = DOMAIN_TABLES[table]
    return reduce(lambda acc, f: acc.withColumn(f.name, F.col(f.name).cast(f.dataType)), schema.fields, df) \
        .select(*schema.fieldNames())

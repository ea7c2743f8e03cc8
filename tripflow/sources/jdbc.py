"""Parallel table transfer to and from a relational database over JDBC.

Reads split the key range into ``partitions`` ranges, one query per task.
Nested columns (the trip arrays) have no portable SQL type, so they travel as
JSON text and are parsed back with their schema on read. Connection details
and credentials come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nested_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType))]


def flatten_for_jdbc(df: DataFrame) -> DataFrame:
    """Nested columns as JSON text, nulls and null slots kept."""
    nested = set(nested_columns(df.schema))
    return df.select(
        *[
            F.to_json(F.col(c), {"ignoreNullFields": "false"}).alias(c) if c in nested else F.col(c)
            for c in df.columns
        ]
    )


def restore_nested(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Parses JSON text columns back into the nested types of ``schema``."""
    nested = {f.name: f.dataType for f in schema.fields if f.name in nested_columns(schema)}
    return df.select(*[F.from_json(F.col(c), nested[c]).alias(c) if c in nested else F.col(c) for c in df.columns])


def write_table(df: DataFrame, url: str, table: str, properties: dict, mode: str = "append", batch_size: int = 10_000) -> None:
    flatten_for_jdbc(df).write.option("batchsize", batch_size).jdbc(url, table, mode=mode, properties=properties)


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    schema: T.StructType,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Reads a table in ``partitions`` parallel range queries over a numeric key, nested columns restored."""
    if partition_column is None:
        df = spark.read.jdbc(url, table, properties=properties)
    else:
        df = spark.read.jdbc(
            url, table, column=partition_column, lowerBound=lower, upperBound=upper, numPartitions=partitions, properties=properties
        )
    return restore_nested(df.select(*[f.name for f in schema.fields]), schema)

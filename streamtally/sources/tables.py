"""Declared schemas and readers for the workload's tables.

Every reader takes the folder holding the tables as an argument. Reads use a
declared schema, so nothing is inferred, and ``strict=True`` compares the
declared schema with the files' own before any data is read: a renamed column
or a changed type fails the job instead of turning into nulls.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SENTENCE_FEED = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("emitted_at", T.TimestampType()),
    T.StructField("sentence", T.StringType()),
])

FOLLOW_EDGES = T.StructType([
    T.StructField("follower", T.StringType()),
    T.StructField("tweeter", T.StringType()),
    T.StructField("followed_at", T.TimestampType()),
])

UNFOLLOW_EDGES = T.StructType([
    T.StructField("follower", T.StringType()),
    T.StructField("tweeter", T.StringType()),
    T.StructField("unfollowed_at", T.TimestampType()),
])

URL_TWEETERS = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("tweeters", T.ArrayType(T.StringType())),
    T.StructField("updated_at", T.TimestampType()),
])

RPC_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("method", T.StringType()),
    T.StructField("args", T.StringType()),
    T.StructField("client", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

SCHEMAS = {
    "sentence_feed": SENTENCE_FEED,
    "follow_edges": FOLLOW_EDGES,
    "unfollow_edges": UNFOLLOW_EDGES,
    "url_tweeters": URL_TWEETERS,
    "rpc_requests": RPC_REQUESTS,
}


class SchemaMismatch(ValueError):
    """The stored files do not have the declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise ``SchemaMismatch`` unless names and types agree (nullability aside)."""
    if _shape(found) != _shape(declared):
        raise SchemaMismatch(
            f"{what}: declared {_shape(declared)} but found {_shape(found)}")


def read_table(spark: SparkSession, data_dir: str, name: str,
               strict: bool = True) -> DataFrame:
    """Read one of the declared tables from ``data_dir``.

    With ``strict`` the files' footer schema is checked first (this reads
    Parquet footers only, no rows).
    """
    declared = SCHEMAS[name]
    path = table_path(data_dir, name)
    if strict:
        check_schema(spark.read.parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path)


def read_stream(spark: SparkSession, folder: str, schema: T.StructType,
                file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files as a stream with a declared schema.

    ``file_glob`` keeps only matching file names, which selects one table in a
    folder that holds several. Each micro-batch takes at most
    ``max_files_per_trigger`` new files, oldest first.
    """
    reader = spark.readStream.format("parquet").schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one of the declared tables stored as ``<data_dir>/<name>.parquet``."""
    return read_stream(spark, data_dir, SCHEMAS[name], f"{name}.parquet",
                       max_files_per_trigger)

"""Table schemas and readers.

Every table is a Parquet dataset named ``<name>.parquet`` below a tables folder.
Readers select columns by name so that Parquet column pruning applies and a
change of physical column order never changes meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LANDING_TEXT_COLUMNS = ["c", "h", "l", "o", "t", "v"]

SCHEMAS: dict[str, T.StructType] = {
    "symbol_catalog": T.StructType([
        T.StructField("id", T.IntegerType()),
        T.StructField("symbol", T.StringType()),
    ]),
    "dim_symbols": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("create_time", T.TimestampType()),
    ]),
    "dim_resolutions": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("resolution", T.StringType()),
        T.StructField("create_time", T.TimestampType()),
    ]),
    "fetch_ledger": T.StructType([
        T.StructField("at", T.LongType()),
        T.StructField("from", T.LongType()),
        T.StructField("to", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("resolution", T.StringType()),
        T.StructField("result", T.StringType()),
    ]),
    "api_responses": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("resolution", T.StringType()),
        T.StructField("req_from", T.LongType()),
        T.StructField("req_to", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("s", T.StringType()),
        T.StructField("t", T.ArrayType(T.LongType())),
        T.StructField("o", T.ArrayType(T.DoubleType())),
        T.StructField("h", T.ArrayType(T.DoubleType())),
        T.StructField("l", T.ArrayType(T.DoubleType())),
        T.StructField("c", T.ArrayType(T.DoubleType())),
        T.StructField("v", T.ArrayType(T.DoubleType())),
        T.StructField("error", T.StringType()),
    ]),
    "landing_files": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]),
    "landing_candles": T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.IntegerType()),
        T.StructField("c", T.StringType()),
        T.StructField("h", T.StringType()),
        T.StructField("l", T.StringType()),
        T.StructField("o", T.StringType()),
        T.StructField("t", T.StringType()),
        T.StructField("v", T.StringType()),
        T.StructField("note", T.StringType()),
    ]),
    "staged_candles": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("resolution", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("isloaded", T.BooleanType()),
        T.StructField("create_time", T.TimestampType()),
    ]),
    "fact_candles": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("symbol_id", T.LongType()),
        T.StructField("resolution_id", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("create_time", T.TimestampType()),
    ]),
    "audit_logs": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("server_id", T.IntegerType()),
        T.StructField("message", T.StringType()),
        T.StructField("create_time", T.TimestampType()),
    ]),
    "events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its columns in schema order."""
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[f"`{f.name}`" for f in schema.fields])


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch.

    File streams watch folders; a table stored as one file is watched through
    a glob that matches exactly that file.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """The symbol catalog as shipped: CSV with an ``id,symbol`` header."""
    return spark.read.schema(SCHEMAS["symbol_catalog"]).option("header", True).csv(path)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The fetch ledger table; a ledger that does not exist yet reads as empty."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return spark.createDataFrame([], SCHEMAS["fetch_ledger"])
    return spark.read.schema(SCHEMAS["fetch_ledger"]).parquet(path)

"""Published datasets as files: CSV and JSON lines per shop, partitioned Parquet tables.

CSV follows the spreadsheet dialect: a header line, quotes doubled, a null as an
empty field, CRLF line ends, no trimming, booleans as True/False and timestamps
as ISO-8601 with a +00:00 offset.  JSON lines keep explicit nulls and write
decimals as strings.  Reading declares the schema and casts from text, so a
round trip returns the written values exactly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shelfwatch.functions.formats import csv_ready, json_ready

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "lineSep": "\r\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}

PARTITION_COLUMN = "source_name"
FOLDER_COLUMN = "shop"  # a copy of it, so that it also stays in the files

# Rows per written file: one task writes each partition, split into files of this size.
MAX_RECORDS_PER_FILE = 5_000_000


def _text_schema(schema: StructType, *, all_text: bool) -> StructType:
    """The schema files are read with: text for values written as text."""
    fields = []
    for f in schema.fields:
        textual = isinstance(f.dataType, (DecimalType, TimestampType, DateType))
        if all_text and f.name != PARTITION_COLUMN:
            textual = True
        fields.append(StructField(f.name, StringType() if textual else f.dataType, True))
    return StructType(fields)


def _cast_back(df: DataFrame, schema: StructType) -> DataFrame:
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, BooleanType):
            c = F.lower(c.cast("string")).try_cast("boolean")
        elif not isinstance(f.dataType, StringType):
            c = c.cast("string").try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _ordered(df: DataFrame, order: list[str] | None) -> DataFrame:
    """Rows range-partitioned and sorted on (shop, order).

    A shop's rows may span several tasks (a large catalog is never written by one
    task); its files then hold consecutive ranges, in part-number order.
    """
    if not order:
        return df
    return df.repartitionByRange(PARTITION_COLUMN, *order).sortWithinPartitions(PARTITION_COLUMN, *order)


def write_csv_dataset(
    df: DataFrame,
    path: str,
    schema: StructType,
    columns: list[str],
    *,
    order: list[str] | None = None,
    shops: list[str] | None = None,
) -> None:
    """Overwrite ``path`` with one CSV folder per shop (``shop=<name>``); the files hold every column.

    ``shops`` lists shops that must have a file even with no rows; they get a
    header-only file, so an emptied report leaves no stale rows behind.
    """
    out = _ordered(df, order).select(*csv_ready(schema, columns), F.col(PARTITION_COLUMN).alias(FOLDER_COLUMN))
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).partitionBy(FOLDER_COLUMN).csv(path)
    if shops:
        _write_header_files(df.sparkSession, path, shops, ",".join(columns) + "\r\n", ".csv")


def write_json_dataset(
    df: DataFrame,
    path: str,
    schema: StructType,
    columns: list[str],
    *,
    order: list[str] | None = None,
    shops: list[str] | None = None,
) -> None:
    """Overwrite ``path`` with JSON lines per shop; nulls explicit, decimals as strings."""
    out = _ordered(df, order).select(*json_ready(schema, columns), F.col(PARTITION_COLUMN).alias(FOLDER_COLUMN))
    out.write.mode("overwrite").option("ignoreNullFields", "false").partitionBy(FOLDER_COLUMN).json(path)
    if shops:
        _write_header_files(df.sparkSession, path, shops, "", ".json")


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def _write_header_files(spark: SparkSession, root: str, shops: list[str], text: str, suffix: str) -> None:
    """Give each listed shop without output a file holding only ``text``.

    The dataset folder is listed once, so the cost does not grow with a call per shop.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    escape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    root_path = jvm.org.apache.hadoop.fs.Path(root.rstrip("/"))
    fs = root_path.getFileSystem(conf)
    present = {status.getPath().getName() for status in fs.listStatus(root_path)} if fs.exists(root_path) else set()
    for shop in shops:
        name = f"{FOLDER_COLUMN}={escape(shop)}"
        if name in present:
            continue
        folder = jvm.org.apache.hadoop.fs.Path(root_path, name)
        stream = fs.create(jvm.org.apache.hadoop.fs.Path(folder, f"part-00000-header{suffix}"), True)
        stream.write(bytearray(text.encode("utf-8")))
        stream.close()


def read_csv_dataset(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset written by ``write_csv_dataset``; empty fields are null.  Missing is an error."""
    if not exists(spark, path):
        raise FileNotFoundError(f"dataset not found: {path}")
    raw = spark.read.options(**CSV_READ_OPTIONS).schema(_text_schema(schema, all_text=True)).csv(path)
    return _cast_back(raw, schema)


def read_json_dataset(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset written by ``write_json_dataset``.  A missing dataset is an error."""
    if not exists(spark, path):
        raise FileNotFoundError(f"dataset not found: {path}")
    raw = spark.read.option("mode", "FAILFAST").schema(_text_schema(schema, all_text=False)).json(path)
    return _cast_back(raw, schema)


def write_partitioned_table(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write Parquet partitioned by ``partition_by``, replacing only the partitions written.

    A retry of a run rewrites exactly that run's partitions, so it never duplicates rows.
    Rows of a partition are brought together first, so small partitions get one file;
    adaptive execution splits a large one over several tasks.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_partitioned_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def write_version(df: DataFrame, root: str, partition_by: list[str]) -> str:
    """Write a whole table as a new version below ``root`` and return its folder; earlier versions stay as they are."""
    newest = newest_version(df.sparkSession, root)
    number = int(newest.rpartition("/version=")[2].split("-")[0]) + 1 if newest else 1
    path = f"{root}/version={number:010d}-{uuid.uuid4().hex}"
    rows = df.hint("rebalance", *partition_by)
    rows.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).partitionBy(*partition_by).parquet(path)
    return path


def newest_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the latest complete version below ``root``, if there is one."""
    if not exists(spark, root):
        return None
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted((status.getPath().getName() for status in fs.listStatus(hadoop_path)), reverse=True)
    return next((f"{root}/{name}" for name in names if exists(spark, f"{root}/{name}/_SUCCESS")), None)

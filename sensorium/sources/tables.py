"""Readers for the stored tables, batch and streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorium.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table, with its declared schema (never inferred)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table as a stream of its Parquet files.

    A table written by Spark is a folder ``<name>.parquet/`` of part files; new
    part files are picked up as they land. A table stored as one file
    ``<name>.parquet`` is read from its folder with a name filter. Each file is
    read once across restarts; ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def distinct_messages(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop repeated deliveries, keeping the listed columns (all by default).

    Rows that share a ``msg_id`` are exact copies, so distinct rows are distinct
    messages. Grouping on the projected columns themselves keeps the plan a
    hash aggregate over only the needed columns, with map-side pre-aggregation.
    """
    return (df.select(*columns) if columns else df).distinct()

"""File sinks that can be rerun without duplicating rows.

* :func:`write_table` replaces a job's own output table: running the job again
  over the same input leaves one copy.
* :func:`append_new` adds to a table that keeps its rows from run to run.
* :func:`append_batch` writes one micro-batch to its own ``batch_id=N`` folder.
  A batch replayed after a restart overwrites what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None, header: bool = False) -> None:
    """Write ``df`` as the table at ``path``, replacing the job's previous output."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if header:
        writer = writer.option("header", "true")
    writer.save(path)
    # Readers opened after this write must list the new files, not cached old ones.
    df.sparkSession.catalog.refreshByPath(path)


def batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def append_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows, over those of an earlier attempt."""
    df.write.mode("overwrite").format(fmt).save(batch_path(path, batch_id))
    df.sparkSession.catalog.refreshByPath(path)


def append_new(df: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows of ``df`` whose ``keys`` the table at ``path`` does not hold yet.

    Running a job again over the same input adds nothing; a new input adds its rows.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        held = spark.read.schema(df.schema).parquet(path).select(*keys).distinct()
        df = df.join(held, keys, "left_anti").select(*df.columns)
    df.write.mode("append").parquet(path)
    spark.catalog.refreshByPath(path)


def committed_batches(spark: SparkSession, path: str) -> list[int]:
    """Ids of the committed batches under ``path``, in ascending order."""
    fs, hpath = _fs_path(spark, f"{path.rstrip('/')}/batch_id=*/_SUCCESS")
    return sorted(int(s.getPath().getParent().getName().split("=", 1)[1]) for s in fs.globStatus(hpath) or [])


def latest_batch(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The newest committed batch id under ``path`` (below ``before`` when given)."""
    ids = [i for i in committed_batches(spark, path) if before is None or i < before]
    return ids[-1] if ids else None


def read_batch(spark: SparkSession, path: str, batch_id: int | None, schema: StructType,
               fmt: str = "parquet") -> DataFrame:
    """One committed batch's rows, or an empty frame when ``batch_id`` is None."""
    if batch_id is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(batch_path(path, batch_id))


def read_batches(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                 after: int | None = None) -> DataFrame:
    """All committed batches under ``path`` (only those after ``after`` when given) as
    one table, with a ``batch_id`` column."""
    ids = [i for i in committed_batches(spark, path) if after is None or i > after]
    if not ids:
        return spark.createDataFrame([], StructType(schema.fields).add("batch_id", LongType()))
    paths = [batch_path(path, i) for i in ids]
    return (spark.read.schema(schema).format(fmt).option("basePath", path).load(paths)
            .select(*schema.fieldNames(), F.col("batch_id").cast("bigint")))


def read_table_or_empty(spark: SparkSession, path: str, schema: StructType,
                        fmt: str = "parquet") -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(path)

"""Writers that replace or append to tables below a workspace folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path``, replacing what an earlier run of the same job wrote,
    and return the written table read back."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).load(path) if not partition_by \
        else df.sparkSession.read.format(fmt).load(path).select(*df.columns)


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows to ``path`` without rewriting earlier files."""
    df.write.mode("append").format(fmt).save(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Spark output (a _SUCCESS marker)."""
    return path_exists(spark, path + "/_SUCCESS")

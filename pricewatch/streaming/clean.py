"""Keep the clean listings current as export files arrive, without cleaning earlier listings again.

A row's only tie to other rows is its model name, which becomes ``other`` while it is
rare. So the clean table has two parts: settled rows, whose model name can no longer change and
which are only ever added to, and open rows, whose name is still rare. An arrival
counts its names, settles the open rows whose names are now frequent, and writes
the remaining open rows anew.

Open rows and name counts alternate between two places, and the counts are written
last. An arrival that is cut off and repeated starts from the state before it,
and a reader always sees a whole state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.config import VEHICLES, ListingPreset
from pricewatch.operators import cleaning
from pricewatch.sources.exports import parse_exports
from pricewatch.sources.sinks import replace_table, table_exists
from pricewatch.sources.tables import SCHEMAS
from pricewatch.streaming.sources import parquet_stream

COUNTS_DDL = "name string, n bigint, arrival bigint"


def _latest(spark: SparkSession, folder: str) -> int | None:
    """The number of the last arrival that was taken in whole; 0 is the starting table."""
    found = [spark.read.schema(COUNTS_DDL).parquet(path).agg(F.max("arrival")).first()[0]
             for path in (f"{folder}/counts/{i}" for i in (0, 1)) if table_exists(spark, path)]
    return max(found, default=None)


def _row_schema(preset: ListingPreset) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cleaning.clean_schema(preset))


def take_in(rows: DataFrame, folder: str, arrival: int, preset: ListingPreset = VEHICLES) -> None:
    """Bring the clean table up to date with raw ``rows``; arrivals are numbered without gaps, from 0 for the first rows."""
    spark = rows.sparkSession
    before, now = (arrival - 1) % 2, arrival % 2
    needed = [preset.key, preset.label, preset.year_column, *preset.category_columns, preset.odometer_column]
    # Parsed once, however often the rows are read below.
    raw = replace_table(cleaning.normalize_text(rows.select(*needed), preset.model_column), f"{folder}/arrived")
    name = F.col(preset.model_column)
    counts = raw.where(name.isNotNull()).groupBy(name.alias("name")).agg(F.count(F.lit(1)).alias("n"))
    waiting = cleaning.modelling_rows(raw, preset).select(*preset.clean_columns)
    if arrival > 0:
        earlier = spark.read.schema(COUNTS_DDL).parquet(f"{folder}/counts/{before}").where("name is not null")
        counts = counts.unionByName(earlier.select("name", "n"))
        waiting = waiting.unionByName(spark.read.schema(_row_schema(preset)).parquet(f"{folder}/open/{before}"))
    counts = counts.groupBy("name").agg(F.sum("n").alias("n"))
    frequent = counts.where(F.col("n") >= preset.rare_threshold).select(F.col("name").alias("_frequent"))
    judged = waiting.join(frequent, name == F.col("_frequent"), "left")
    settled = name.isNull() | F.col("_frequent").isNotNull()
    (judged.where(settled).withColumn(preset.model_column, F.coalesce("_frequent", F.lit(preset.rare_value)))
     .select(*preset.clean_columns).write.mode("overwrite").parquet(f"{folder}/settled/arrival={arrival}"))
    judged.where(~settled).select(*preset.clean_columns).write.mode("overwrite").parquet(f"{folder}/open/{now}")
    # A row without a name marks the arrival, also where no listing has one.
    mark = spark.range(1).select(F.lit(None).cast("string").alias("name"), F.lit(0).cast("bigint").alias("n"))
    (counts.unionByName(mark).withColumn("arrival", F.lit(arrival).cast("bigint"))
     .write.mode("overwrite").parquet(f"{folder}/counts/{now}"))


def read_clean(spark: SparkSession, folder: str, preset: ListingPreset = VEHICLES) -> DataFrame:
    """The clean table after the last arrival that was taken in whole."""
    latest = _latest(spark, folder)
    rows = _row_schema(preset)
    settled = spark.read.schema(f"{rows}, arrival bigint").parquet(f"{folder}/settled").where(F.col("arrival") <= latest)
    rare = spark.read.schema(rows).parquet(f"{folder}/open/{latest % 2}").withColumn(preset.model_column, F.lit(preset.rare_value))
    return settled.select(*preset.clean_columns).unionByName(rare)


def start_incremental_clean(listings: DataFrame, source: str, folder: str, glob: str | None = None,
                            available_now: bool = True, max_files: int | None = None, preset: ListingPreset = VEHICLES):
    """Start from all ``listings``, then take in export files as they land in ``source``, each file id once."""
    spark = listings.sparkSession
    if _latest(spark, folder) is None:
        take_in(listings, folder, 0, preset)
    files = parquet_stream(spark, source, SCHEMAS["listing_exports"], glob, max_files).dropDuplicates(["file_id"])

    def write_batch(batch: DataFrame, epoch: int) -> None:
        take_in(parse_exports(batch), folder, epoch + 1, preset)

    writer = files.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{folder}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

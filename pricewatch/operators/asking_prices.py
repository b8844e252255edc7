"""Asking prices over time: repeated scrapes of a listing folded into price versions.

The history is a table partitioned by a hash of the listing id, beside the scrapes that
it is made from. A delivery of scrapes is stored under its own name, and only
the partitions that it touches are folded again. Deliveries may therefore
come in any order, overlap, or run twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewatch.config import VEHICLES

SCRAPES_DDL = "id bigint, scraped_at timestamp, price bigint, delivery string, part int"
HISTORY_COLUMNS = ("id", "version", "price", "valid_from", "valid_to", "n_scrapes", "change")


def scrapes(rows: DataFrame) -> DataFrame:
    """One row per id and time, with the lowest price seen then; null if no row has one."""
    return rows.groupBy(VEHICLES.key, "scraped_at").agg(F.min(VEHICLES.label).alias("price"))


def price_versions(rows: DataFrame) -> DataFrame:
    """One row per id and asking price held, from its first scrape until the next price.

    A missing price counts as a value: it begins a version after a known price, and ends with the
    next one. ``change`` is the step from the version before, null where either price is missing.
    """
    in_time = Window.partitionBy("id").orderBy("scraped_at")
    before = F.lag(F.struct("price")).over(in_time)
    begins = before.isNull() | ~F.col("price").eqNullSafe(before["price"])
    numbered = (scrapes(rows).withColumn("begins", begins)
                .withColumn("version", F.count_if("begins").over(in_time).cast("int")))
    versions = numbered.groupBy("id", "version").agg(
        F.first("price").alias("price"), F.min("scraped_at").alias("valid_from"), F.count(F.lit(1)).alias("n_scrapes"))
    by_version = Window.partitionBy("id").orderBy("version")
    return versions.select("id", "version", "price", "valid_from", F.lead("valid_from").over(by_version).alias("valid_to"),
                           "n_scrapes", (F.col("price") - F.lag("price").over(by_version)).alias("change"))


def take_in(rows: DataFrame, folder: str, delivery: str, parts: int = 32) -> None:
    """Take a delivery of scrapes (id, scraped_at, price) into the history table below ``folder``.

    ``delivery`` names it, so that a delivery which runs again adds nothing. ``parts`` must stay
    the same for the life of a table; more of them make each one smaller.
    """
    spark = rows.sparkSession
    arrived = f"{folder}/scrapes/delivery={delivery}"
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    (scrapes(rows).withColumn("part", part).repartition("part")
     .write.mode("overwrite").partitionBy("part").parquet(arrived))
    # A number for each touched partition.
    touched = [r[0] for r in spark.read.schema(SCRAPES_DDL).parquet(arrived).select("part").distinct().collect()]
    known = spark.read.schema(SCRAPES_DDL).parquet(f"{folder}/scrapes").where(F.col("part").isin(touched))
    (price_versions(known).withColumn("part", part).repartition("part")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(f"{folder}/history"))


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    ddl = ("id bigint, version int, price bigint, valid_from timestamp, valid_to timestamp, n_scrapes bigint, "
           "change bigint, part int")
    return spark.read.schema(ddl).parquet(f"{folder}/history").select(*HISTORY_COLUMNS)


def price_at(history: DataFrame, moments: DataFrame, time: str = "moment") -> DataFrame:
    """``moments`` (id, a time, any further columns) with the asking price held then; null before the first scrape."""
    held = history.select("id", F.col("price").alias("asking_price"), "valid_from", "valid_to")
    at = F.col(time)
    during = (at >= F.col("valid_from")) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    return moments.alias("m").join(held.alias("h"), (F.col("m.id") == F.col("h.id")) & during, "left").select("m.*", "asking_price")

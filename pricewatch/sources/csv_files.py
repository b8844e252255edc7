"""CSV files that round-trip every string byte for byte.

Spark's CSV writer trims outer spaces and its reader splits quoted line
breaks unless told otherwise; these options keep values exact: every field
quoted with doubled quotes, no trimming on either side, multi-line records
on read. Null is written as NULL_TOKEN and an empty string as ``""``, so both
survive the trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Marks a null field. Reading cannot tell a quoted value from it, so it is a text that no data holds.
NULL_TOKEN = "\u2400null:6f1c0e52-58a4-4d0b-9a55-0c1f7d2f9b3e\u2400"

_COMMON = {"header": "true", "quote": '"', "escape": '"', "sep": ",",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write with one header line per file, replacing what the target held."""
    (df.write.mode("overwrite").options(**_COMMON)
     .option("quoteAll", "true").option("nullValue", NULL_TOKEN).option("emptyValue", '""')
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files written by ``write_csv`` with a declared schema."""
    return (spark.read.options(**_COMMON).option("multiLine", "true")
            .option("nullValue", NULL_TOKEN).option("emptyValue", "")
            .option("mode", "FAILFAST").schema(schema).csv(path))

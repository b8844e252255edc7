"""Jobs over the training-run log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewatch.operators import history
from pricewatch.sources.tables import read_table


def production_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.production_history(read_table(spark, data_dir, "model_runs"))


def model_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.model_info(read_table(spark, data_dir, "model_runs"))

"""Jobs that look at clean listings as vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewatch.operators import asking_prices, cleaning, vehicles
from pricewatch.plans import listings, models
from pricewatch.session import workspace


def unique_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per vehicle, so that relisted and rescraped cars count once."""
    return vehicles.unique_vehicles(cleaning.clean_listings(listings.raw_listings(spark, data_dir), carry=["VIN", "scraped_at"]))


def comparable_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """What comparable cars cost in the 30 days before each listing."""
    return vehicles.comparable_prices(cleaning.clean_listings(listings.raw_listings(spark, data_dir), carry=["scraped_at"]))


def value_loss_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast each make and model loses value with age and with mileage."""
    return vehicles.value_loss(listings.clean_frame(spark, data_dir))


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The asking prices that each listing has had, and when.

    The listings come in one delivery per month of scraping, as they would over time. A
    table belongs to one state of the listings; running the job again brings it the same deliveries.
    """
    folder = f"{workspace(spark, data_dir)}/asking_prices/{models.input_state(spark, data_dir).replace(':', '_')}"
    rows = listings.raw_listings(spark, data_dir).select("id", "scraped_at", "price")
    month = F.date_format("scraped_at", "yyyy-MM")
    months = [r[0] for r in rows.select(month).distinct().collect()]
    for name in sorted(months) or ["none"]:
        asking_prices.take_in(rows.where(month == name), folder, name)
    return asking_prices.read_history(spark, folder)

"""Column names and thresholds of the used-vehicle preset.

Every operator takes these as parameters; this module only holds the default
values that the listing jobs use.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ListingPreset:
    """Names and thresholds that describe a listings table and its cleaning."""

    key: str = "id"
    label: str = "price"
    # Link, free-text, identifier and position columns removed before profiling.
    link_columns: tuple[str, ...] = (
        "url", "region_url", "image_url", "description", "VIN", "county", "lat", "long",
    )
    # The nine category features, in feature-manifest order.
    category_columns: tuple[str, ...] = (
        "manufacturer", "model", "fuel", "title_status", "transmission",
        "drive", "type", "paint_color", "state",
    )
    numeric_features: tuple[str, ...] = ("odometer", "car_age")
    model_column: str = "model"
    year_column: str = "year"
    age_column: str = "car_age"
    odometer_column: str = "odometer"
    rare_threshold: int = 200
    rare_value: str = "other"
    missing_value: str = "unknown"
    # (low, high) bounds: price and odometer exclusive, year inclusive.
    price_range: tuple[float, float] = (500, 100000)
    odometer_range: tuple[float, float] = (0, 300000)
    year_range: tuple[float, float] = (1990, 2024)
    base_year: int = 2024
    sparse_threshold: float = 0.40
    # Repeatable split and sample: md5 salt prefixes, share in ten-thousandths.
    split_salt: str = "split:42:"
    sample_salt: str = "sample:42:"
    test_share: int = 2000
    sample_share: int = 2000

    @property
    def filled_categories(self) -> tuple[str, ...]:
        """Category columns whose nulls become the missing-value word."""
        return tuple(c for c in self.category_columns if c != self.model_column)

    @property
    def clean_columns(self) -> tuple[str, ...]:
        return (self.key, self.label, *self.category_columns, *self.numeric_features)

    @property
    def feature_columns(self) -> tuple[str, ...]:
        return (*self.category_columns, *self.numeric_features)


VEHICLES = ListingPreset()


@dataclass(frozen=True)
class ForestParams:
    """Random-forest settings of a training run."""

    num_trees: int = 50
    seed: int = 42
    max_depth: int = 30
    # A numeric feature is split at one of max_bins - 1 quantiles of the train rows.
    max_bins: int = 32
    # Different draws of a tree's rows that one task finishes. Larger parts of a tree are split by
    # all tasks together; the trees are the same for any value.
    task_rows: int = 500_000
    test_size: float = 0.2
    model_name: str = "RandomForestRegressor"


FOREST = ForestParams()

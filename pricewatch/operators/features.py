"""Label separation, one-hot vocabulary, feature manifest and encoders.

Tables are encoded by joining the stored levels, so any number of them will do.
Spark ML's indexer, which training uses, and its one-hot encoder need the vocabulary
on the driver: ``Manifest`` holds it there and checks its size first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Transformer
from pyspark.ml.feature import (OneHotEncoder, StringIndexerModel, VectorAssembler,
                                VectorSlicer)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewatch.config import VEHICLES, ListingPreset
from pricewatch.functions.distribution import unpivot_columns

MAX_VOCABULARY = 200_000


def split_label(df: DataFrame, preset: ListingPreset = VEHICLES) -> DataFrame:
    """id, label and exactly the model features; a missing label column is an error."""
    if preset.label not in df.columns:
        raise ValueError(f"the table has no label column {preset.label!r}")
    missing = [c for c in preset.feature_columns if c not in df.columns]
    if missing:
        raise ValueError(f"the table lacks feature columns: {missing}")
    return df.select(preset.key, F.col(preset.label).alias("label"), *preset.feature_columns)


def one_hot_fit(df: DataFrame, columns: Sequence[str] = VEHICLES.category_columns) -> DataFrame:
    """Distinct levels per column, ranked in code-point order; rank 1 is the dropped level.

    Levels are deduplicated map-side first; the ranking window then runs per
    column over distinct levels only.
    """
    return ranked_levels(unpivot_columns(df, [], list(columns), "source_column", "level")
                         .where(F.col("level").isNotNull()).distinct())


def ranked_levels(levels: DataFrame) -> DataFrame:
    """Distinct (source_column, level) rows with their rank per column and whether they become a feature."""
    w = Window.partitionBy("source_column").orderBy("level")
    return levels.select("source_column", "level",
                         F.row_number().over(w).cast("int").alias("level_rank"),
                         (F.row_number().over(w) > 1).alias("kept"))


@dataclass(frozen=True)
class Manifest:
    """The ordered encoded features: numeric columns, then kept levels per column."""

    numeric: tuple[str, ...]
    categories: tuple[str, ...]
    levels: dict  # column -> tuple of all levels in code-point order (first one dropped)

    @classmethod
    def from_levels(cls, levels: DataFrame, numeric: Sequence[str] = VEHICLES.numeric_features,
                    categories: Sequence[str] = VEHICLES.category_columns,
                    max_levels: int = MAX_VOCABULARY) -> "Manifest":
        """Collect a ``one_hot_fit`` frame after checking that it fits the driver."""
        rows = levels.select("source_column", "level").limit(max_levels + 1).collect()
        if len(rows) > max_levels:
            raise ValueError(f"a vocabulary of more than {max_levels} levels; collapse rare levels first")
        by_col: dict[str, list[str]] = {c: [] for c in categories}
        for r in rows:
            by_col.setdefault(r["source_column"], []).append(r["level"])
        return cls(tuple(numeric), tuple(categories),
                   {c: tuple(sorted(v)) for c, v in by_col.items()})

    def rows(self) -> list[tuple[int, str, str, str | None]]:
        """(position, feature, source_column, level) in manifest order."""
        out = [(i + 1, c, c, None) for i, c in enumerate(self.numeric)]
        for c in self.categories:
            for level in self.levels.get(c, ())[1:]:
                out.append((len(out) + 1, f"{c}_{level}", c, level))
        return out

    @property
    def size(self) -> int:
        return len(self.numeric) + sum(max(len(self.levels.get(c, ())) - 1, 0) for c in self.categories)

    def indicators(self, spark: SparkSession) -> DataFrame:
        """The indicator features as a table: position, feature, source_column, level."""
        return self.to_frame(spark).where("level is not null")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows(),
                                     "position int, feature string, source_column string, level string")


@dataclass(frozen=True)
class ManifestTable:
    """The encoded features held as a table, for any number of levels."""

    numeric: tuple[str, ...]
    categories: tuple[str, ...]
    rows: DataFrame

    def indicators(self, spark: SparkSession) -> DataFrame:
        """The indicator features: position, feature, source_column, level."""
        return self.rows.where("level is not null")


def feature_manifest(levels: DataFrame, numeric: Sequence[str] = VEHICLES.numeric_features,
                     categories: Sequence[str] = VEHICLES.category_columns) -> DataFrame:
    """The manifest as a frame, computed from a ``one_hot_fit`` frame in Spark."""
    spark = levels.sparkSession
    order = F.create_map(*[x for i, c in enumerate(categories) for x in (F.lit(c), F.lit(i))])
    kept = levels.where("kept").withColumn("_col_order", order[F.col("source_column")])
    per_col = kept.groupBy("source_column", "_col_order").agg(F.count(F.lit(1)).alias("_k"))
    # One row per category column: the offset window runs over the schema.
    before = Window.orderBy("_col_order").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_col.select("source_column",
                             F.coalesce(F.sum("_k").over(before), F.lit(0)).alias("_offset"))
    indicators = (kept.join(offsets, "source_column")
                  .select((F.lit(len(numeric)) + F.col("_offset") + F.col("level_rank") - 1)
                          .cast("int").alias("position"),
                          F.concat_ws("_", "source_column", "level").alias("feature"),
                          "source_column", "level"))
    numeric_rows = spark.createDataFrame([(i + 1, c, c, None) for i, c in enumerate(numeric)],
                                         "position int, feature string, source_column string, level string")
    return numeric_rows.unionByName(indicators)


def encode_rows(df: DataFrame, levels: DataFrame, keep: Sequence[str],
                numeric: Sequence[str] = VEHICLES.numeric_features,
                categories: Sequence[str] = VEHICLES.category_columns) -> DataFrame:
    """keep..., the numeric features and ``active_features``, the indicators equal to 1 by manifest position.

    ``levels`` is a ``one_hot_fit`` frame, best stored by source column: Spark then
    sends a column's levels to every task when their files are small, and
    shuffles them when they are not. Values match exactly; null, unseen and first
    levels activate nothing.
    """
    for i, c in enumerate(categories):
        kept = levels.where((F.col("source_column") == c) & F.col("kept")).select(
            F.col("level").alias(f"_level{i}"), F.concat_ws("_", "source_column", "level").alias(f"_active{i}"))
        df = df.join(kept, df[c] == kept[f"_level{i}"], "left")
    # A row has one value per column, so the columns' order is that of the manifest.
    return df.select(*keep, *[F.col(c).cast("double").alias(c) for c in numeric],
                     F.array_compact(F.array(*(f"_active{i}" for i in range(len(categories))))).alias("active_features"))


def level_indexers(manifest: Manifest) -> list[Transformer]:
    """Spark ML stages that number each category's levels in code-point order; null and unseen ones come last."""
    # One indexer per column: a multi-column indexer built from label arrays of
    # different lengths pads the shorter ones with a null label.
    return [StringIndexerModel.from_arrays_of_labels(
        [list(manifest.levels[c])], inputCols=[c], outputCols=[f"_{c}_idx"], handleInvalid="keep")
        for c in manifest.categories]


def vector_stages(manifest: Manifest, output: str = "features") -> list[Transformer]:
    """Spark ML stages turning the raw columns into the manifest-ordered feature vector.

    The indexer is built from the stored vocabulary (code-point order), keeps
    null and unseen levels in an extra slot that the encoder drops, and the
    slicer removes each column's first level, so the vector has exactly the
    manifest layout. Slicing once after assembling also handles a column with
    a single level.
    """
    cats = list(manifest.categories)
    encoder = OneHotEncoder(inputCols=[f"_{c}_idx" for c in cats],
                            outputCols=[f"_{c}_vec" for c in cats], dropLast=True)
    assembler = VectorAssembler(inputCols=[*manifest.numeric, *[f"_{c}_vec" for c in cats]],
                                outputCol="_assembled", handleInvalid="keep")
    keep_idx = list(range(len(manifest.numeric)))
    offset = len(manifest.numeric)
    for c in cats:
        n = len(manifest.levels[c])
        keep_idx.extend(range(offset + 1, offset + n))
        offset += n
    slicer = VectorSlicer(inputCol="_assembled", outputCol=output, indices=keep_idx)
    return [*level_indexers(manifest), encoder, assembler, slicer]

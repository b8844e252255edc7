"""Vocabulary, manifest, encoders and splits on small frames built here."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from pricewatch.operators import features as FE
from pricewatch.operators import sampling
from pricewatch.sources.sinks import replace_table


def test_drop_first_encoding_and_unseen_levels(spark):
    fit = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0)], "c string, odometer double")
    manifest = FE.Manifest.from_levels(FE.one_hot_fit(fit, ["c"]), numeric=("odometer",), categories=("c",))
    assert [r[1] for r in manifest.rows()] == ["odometer", "c_b", "c_c"]
    new = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 1.0), ("z", 1.0), (None, 1.0)],
                                "c string, odometer double")
    encoded = FE.encode_rows(new, FE.one_hot_fit(fit, ["c"]), ["c"], ["odometer"], ["c"])
    assert {r.c: r.active_features for r in encoded.collect()} == {"a": [], "b": ["c_b"], "c": ["c_c"], "z": [], None: []}
    assert encoded.count() == 5
    stages = FE.vector_stages(manifest)
    from pyspark.ml import Pipeline
    vec = Pipeline(stages=stages).fit(new).transform(new).select(vector_to_array("features").alias("v"))
    assert [r.v[1:] for r in vec.collect()] == [[0, 0], [1, 0], [0, 1], [0, 0], [0, 0]]


def test_any_number_of_levels_encodes(spark, tmp_path):
    rows = spark.range(210_000).selectExpr("id", "concat('m', id) as model", "'gas' as fuel", "1.0 as odometer")
    levels = replace_table(FE.one_hot_fit(rows, ["model", "fuel"]), str(tmp_path / "levels"), ["source_column"])
    encoded = FE.encode_rows(rows, levels, ["id"], ["odometer"], ["model", "fuel"])
    assert encoded.where("active_features = array(concat('model_m', id))").count() == 209_999
    assert encoded.where("size(active_features) = 0").select("id").collect() == [(0,)]


def test_single_level_column_gives_no_indicator(spark):
    fit = spark.createDataFrame([("only", "x"), ("only", "y")], "a string, b string")
    levels = FE.one_hot_fit(fit, ["a", "b"])
    rows = {(r.source_column, r.level): r for r in levels.collect()}
    assert rows[("a", "only")].kept is False and rows[("b", "y")].level_rank == 2
    manifest = FE.Manifest.from_levels(levels, numeric=(), categories=("a", "b"))
    assert [r[1] for r in manifest.rows()] == ["b_y"]
    frame = FE.feature_manifest(levels, numeric=(), categories=("a", "b")).collect()
    assert [(r.position, r.feature) for r in frame] == [(1, "b_y")]


def test_levels_sort_by_code_point(spark):
    fit = spark.createDataFrame([("suv",), ("SUV",), ("Éclair",), ("zeta",)], "t string")
    levels = FE.one_hot_fit(fit, ["t"]).orderBy("level_rank").collect()
    assert [r.level for r in levels] == sorted(["suv", "SUV", "Éclair", "zeta"])


def test_split_keeps_copies_together_in_any_layout(spark):
    rows = [(i % 500,) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long")
    a = sampling.train_test_split(df.repartition(7)).distinct()
    b = sampling.train_test_split(df.repartition(3)).distinct()
    assert a.count() == 500 and sorted(a.collect()) == sorted(b.collect())
    share = a.where("split = 'test'").count() / 500
    assert 0.1 < share < 0.3


def test_sample_differs_from_test_split(spark):
    df = spark.createDataFrame([(i,) for i in range(3000)], "id long")
    sample = {r.id for r in sampling.sample_fraction(df).collect()}
    test = {r.id for r in sampling.train_test_split(df).where("split = 'test'").collect()}
    assert sample != test and 0.15 < len(sample) / 3000 < 0.25


def test_retrain_union_keeps_duplicates(spark):
    df = spark.createDataFrame([(1, 10), (1, 10), (2, 20)], "id long, price long")
    out = sampling.retrain_union(df, df.where(F.col("id") == 1))
    assert out.count() == 5

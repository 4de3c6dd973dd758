"""Test sparse vector encoding with category lookup tables."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.linalg import SparseVector
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import expr, inline_outer

from shelfcast.models.selection import EstimatorSpec, cross_validate
from shelfcast.models.vectorizer import SparseVectorizer
from shelfcast.operators.vectors import SparseEncoder, vector_entries
from shelfcast.plans.vectors import sparse_feature_vectors
from shelfcast.sources.literals import create_literal_df
from shelfcast.sources.paths import SharedPath
from tests.support import get_physical_plan, rows_per_partition, collect_sorted

INPUT_SCHEMA = "id int, x double, `the.town` string, item bigint, nothing string"


def test_reloaded_encoder_maps_reference_null_and_unseen_categories_to_zeros(
    spark, tmp_path
):
    train_rows = [
        (0, 1.5, "b", 2, None),
        (1, 0.0, "B", 10, None),
        (2, None, "", 1, None),
    ]
    train_rows.append((3, -1.0, None, 2, None))
    prefixes = {"the.town": "town_", "nothing": "no_", "item": "item_"}
    encoder_path = SharedPath(spark, str(tmp_path))
    SparseEncoder.fit(
        create_literal_df(spark, train_rows, INPUT_SCHEMA), ["x"], prefixes
    ).save(encoder_path)
    encoder = SparseEncoder.load(encoder_path)
    unseen_rows = [(4, 1e-300, "new", 3, "a"), (5, 0.0, "b ", None, None)]
    feature_names = ["x", "town_B", "town_b", "item_10", "item_2"]
    assert collect_sorted(encoder.feature_names(spark)) == list(
        enumerate(feature_names)
    )
    expected = [{0: 1.5, 2: 1, 4: 1}, {1: 1, 3: 1}, {}, {0: -1, 4: 1}, {0: 1e-300}, {}]
    encoded_rows = (
        encoder.encode(create_literal_df(spark, train_rows + unseen_rows, INPUT_SCHEMA))
        .orderBy("id")
        .collect()
    )
    assert [row.features for row in encoded_rows] == [
        SparseVector(5, entries) for entries in expected
    ]
    assert [row[:-1] for row in encoded_rows] == train_rows + unseen_rows


def test_high_cardinality_encoding_avoids_skew_and_collecting_categories(
    spark, as_if_large, configure, monkeypatch
):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(300_000).selectExpr(
        "id", "1000000 + if(id < 100000, 7, id - 100000) AS item"
    )
    original_collect = type(df).collect
    collect_sizes = []
    monkeypatch.setattr(
        type(df),
        "collect",
        lambda self: collect_sizes.append(len(rows := original_collect(self))) or rows,
    )
    encoder = SparseEncoder.fit(df, [], {"item": "item_"})
    encoded_df = encoder.encode(df)
    assert (
        encoder.size == 199_999
        and max(collect_sizes) < 100
        and "Python" not in get_physical_plan(encoded_df)
    )
    assert max(rows_per_partition(encoded_df)) < 1.3 * 300_000 / 8
    entries_df = encoded_df.select("item", inline_outer(vector_entries("features")))
    assert (
        entries_df.filter("position <=> nullif(item - 1000001, -1)").count() == 300_000
    )


def test_cross_validation_selects_categorical_columns_and_pipeline_round_trips(
    spark, tmp_path
):
    df = spark.range(600, numPartitions=1).selectExpr(
        "id % 7 AS x",
        "id % 11 AS shop",
        "id % 30 AS item",
        "2D * x + item * item % 17 AS label",
        "id",
    )
    vectorizer = SparseVectorizer(numberCols=["x"])
    pipeline = Pipeline(stages=[vectorizer, LinearRegression()])
    estimator_spec = EstimatorSpec(
        "effects", pipeline, {vectorizer.levelCols: [["shop"], ["item"]]}
    )
    best, worst = cross_validate(df, [estimator_spec], expr("int(id DIV 300)"), 2)
    assert (
        best.description == "levelCols=['item']"
        and worst.scores.mean < 0.6 < 0.999 < best.scores.mean
    )

    best.estimator.fit(df).save(f"{tmp_path}/model")
    inference_df = create_literal_df(
        spark, [(1, 3), (2, 404), (3, None)], "x long, item long"
    )
    scored_df = PipelineModel.load(f"{tmp_path}/model").transform(inference_df)
    assert dict(collect_sorted(scored_df, "x", "prediction")) == pytest.approx(
        {1: 11, 2: 4, 3: 6}
    )
    assert scored_df.schema["features"].metadata == {"ml_attr": {"num_attrs": 30}}


def test_spark_ml_trains_on_saved_vectors(spark, steady, tmp_path):
    entries_df = sparse_feature_vectors(
        spark, steady, str(tmp_path), attributes=["major_category", "shop_id"]
    )
    assert ("shop_id_31",) in collect_sorted(entries_df.select("feature").distinct())
    vectors_df = spark.read.parquet(f"{tmp_path}/sparse_feature_vectors/vectors")
    assert (
        vectors_df.count()
        == entries_df.select("shop_id", "item_id", "year").distinct().count()
    )
    model = LinearRegression(regParam=0.01).fit(vectors_df.dropna())
    assert (
        sum(model.coefficients[:10]) == pytest.approx(1, abs=0.1)
        and model.summary.r2 > 0.6
    )

"""Shared scoring and backtest helpers for the model training jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from shelfcast.functions.keys import SHOP_ITEM_KEYS
from shelfcast.functions.numbers import clip_forecast, rmse
from shelfcast.models.regressor import Regressor
from shelfcast.sources.outputs import report_rmse
from shelfcast.sources.parquet import read_table, write_table
from shelfcast.sources.paths import SharedPath


def score_requests(requests_df: DataFrame, model: Regressor, clip: bool) -> DataFrame:
    """Return the forecast table for requests that already contain the model's feature columns."""
    forecast_df = requests_df.select(
        "id", *SHOP_ITEM_KEYS, model.prediction().alias("item_cnt_month")
    )
    units = col("item_cnt_month")
    return forecast_df.withColumn(
        "item_cnt_month", clip_forecast(units) if clip else units
    )


def holdout_rmse(
    split_df: DataFrame, models: Mapping[str, Regressor]
) -> dict[str, float | None]:
    """Return each model's RMSE, in units, on the ``is_test`` rows, or ``None`` if there are none."""
    return _compute_test_rmse(
        _predict(split_df.filter("is_test"), [], models), list(models)
    )


def write_backtest(
    split_df: DataFrame,
    keys: Sequence[str],
    models: Mapping[str, Regressor],
    output_dir: SharedPath,
) -> None:
    """Write ``predictions`` (one row per example, one column per model) and ``rmse.json``."""
    predictions_df = write_table(
        _predict(split_df, keys, models), output_dir / "predictions"
    )
    report_rmse(_compute_test_rmse(predictions_df, list(models)), output_dir)


def read_backtest(output_dir: SharedPath) -> DataFrame:
    """Read a backtest as one row per ``model`` and example, with ``predicted`` and the model's ``test_rmse``."""
    predictions_df = read_table(output_dir / "predictions")
    rmse_by_model = (output_dir / "rmse.json").read_json()
    model_structs = [
        struct(
            lit(model_name).alias("model"),
            col(model_name).alias("predicted"),
            lit(test_rmse).cast("double").alias("test_rmse"),
        )
        for model_name, test_rmse in rmse_by_model.items()
    ]
    example_cols = predictions_df.drop(*rmse_by_model).columns
    long_df = predictions_df.select(*example_cols, inline(array(*model_structs)))
    return long_df.select("model", *example_cols, "predicted", "test_rmse")


def _predict(
    split_df: DataFrame, keys: Sequence[str], models: Mapping[str, Regressor]
) -> DataFrame:
    (label_col,) = {model.design.label for model in models.values()}
    prediction_cols = [model.prediction().alias(name) for name, model in models.items()]
    return split_df.select(
        *keys, col(label_col).alias("actual"), "is_test", *prediction_cols
    )


def _compute_test_rmse(
    predictions_df: DataFrame, model_names: list[str]
) -> dict[str, float | None]:
    rmse_exprs = [rmse(col("actual"), col(name)).alias(name) for name in model_names]
    return predictions_df.filter("is_test").agg(*rmse_exprs).first().asDict()

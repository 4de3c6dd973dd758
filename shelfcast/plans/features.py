"""Feature engineering jobs that split, scale, encode and align model inputs as standalone tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from shelfcast.functions.dates import format_month, year_month
from shelfcast.functions.keys import SHOP_ITEM_KEYS, SHOP_ITEM_YEAR_KEYS, series_key
from shelfcast.functions.numbers import powers
from shelfcast.operators.encoding import OneHotEncoding, align_columns
from shelfcast.operators.gaps import fill_monthly_gaps
from shelfcast.operators.matrices import SeasonalWindow, month_column, pivot_periods
from shelfcast.operators.requests import join_features
from shelfcast.operators.rollup import monthly_units
from shelfcast.operators.scaling import Scaler
from shelfcast.operators.splits import (
    SPLIT_SEED,
    TEST_SHARE,
    with_random_holdout,
    with_temporal_holdout,
    training_rows,
)
from shelfcast.plans.examples import AttributeFeatures, SeasonalExamples
from shelfcast.plans.run import RunContext
from shelfcast.scope import BOOSTING_SCOPE, DEFAULT_SCOPE, Scope
from shelfcast.sources.parquet import read_table, write_table
from shelfcast.sources.paths import SharedPath
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import DataPaths


def request_features(
    spark: SparkSession, data: DataPaths, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return each request's monthly units for the target year to date, zero-filled for pairs with no sales."""
    run = RunContext(spark, data, scope)
    season = SeasonalWindow(scope)
    features_df = join_features(
        run.requests, season.current_year(season.matrix(run.history))
    )
    return features_df.select("id", series_key(), "is_seen", *season.features)


def lag_matrix(
    spark: SparkSession, data: DataPaths, *, scope: Scope = BOOSTING_SCOPE
) -> DataFrame:
    """Return each series' last observed month as ``label`` and earlier months as ``lag_01`` onward."""
    pivoted_df = pivot_periods(RunContext(spark, data, scope).history, scope.history)
    latest_col, *earlier_cols = (
        col(month_column(month)) for month in reversed(scope.history)
    )
    lag_cols = [
        units.alias(f"lag_{lag:02d}") for lag, units in enumerate(earlier_cols, start=1)
    ]
    return pivoted_df.select(series_key(), latest_col.alias("label"), *lag_cols)


def polynomial_features(
    spark: SparkSession,
    data: DataPaths,
    *,
    scope: Scope = DEFAULT_SCOPE,
    degree: int = 2,
) -> DataFrame:
    """Return gap-filled monthly series with powers of the time index, for trend regression."""
    filled_df = fill_monthly_gaps(
        monthly_units(RunContext(spark, data, scope).sales), scope.last_month
    )
    terms = [
        x.alias(f"x{power}")
        for power, x in enumerate(powers(col("time_index"), degree))
    ]
    return filled_df.select(*SHOP_ITEM_KEYS, "time_index", *terms, "item_cnt_month")


def one_hot_pairs(
    spark: SparkSession,
    data: DataPaths,
    output: str | None = None,
    *,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """One-hot encode location and category for each known shop-item pair with sales.

    Returns the name and position of each active indicator. Writes ``pairs``, with one 0/1 column
    per indicator, and the fitted encodings as ``levels.json``.
    """
    run = RunContext(spark, data, scope)

    def write(output_dir: SharedPath) -> None:
        enriched_df = run.segment(run.sales.select(SHOP_ITEM_KEYS).distinct())
        pairs_df = materialize(
            enriched_df.select(*SHOP_ITEM_KEYS, "loc_name", "item_category_name")
        )
        location_encoding = OneHotEncoding.fit(pairs_df, "loc_name", "loc_name_")
        category_encoding = OneHotEncoding.fit(pairs_df, "item_category_name", "cat_")
        location_encoded_df = location_encoding.encode(pairs_df, pairs_df.columns)
        write_table(
            category_encoding.encode(location_encoded_df, location_encoded_df.columns),
            output_dir / "pairs",
        )
        (output_dir / "levels.json").write_json(
            [location_encoding.to_json(), category_encoding.to_json()]
        )

    output_dir = run.publish(output, "one_hot_pairs", write)
    location_encoding, category_encoding = (
        OneHotEncoding(**params) for params in (output_dir / "levels.json").read_json()
    )
    return read_table(output_dir / "pairs").select(
        *SHOP_ITEM_KEYS,
        location_encoding.active().alias("loc_indicator"),
        location_encoding.position().alias("loc_position"),
        category_encoding.active().alias("cat_indicator"),
        (category_encoding.position() + len(location_encoding.levels)).alias(
            "cat_position"
        ),
        lit(len(location_encoding.levels) + len(category_encoding.levels)).alias(
            "n_indicators"
        ),
    )


def aligned_request_features(
    spark: SparkSession,
    data: DataPaths,
    output: str | None = None,
    *,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Build the shop baseline's scoring features for each request with a known shop.

    The location encoding is fitted on the training data, regardless of which shops are requested.
    Writes ``scoring``, with ``id`` followed by exactly the training columns, and ``summary``,
    which is returned.
    """
    run = RunContext(spark, data, scope)

    def write(output_dir: SharedPath) -> None:
        train_pairs_df = run.catalog.keep_known(
            run.history.select(SHOP_ITEM_KEYS).distinct()
        )
        attributes = AttributeFeatures.of_shops(run, train_pairs_df)
        requests_df = attributes.shop_requests()
        location_encoding = attributes.locations
        numeric_cols = ["month", *attributes.columns]
        scoring_df = location_encoding.encode(requests_df, ["id", *numeric_cols])
        write_table(
            align_columns(
                scoring_df, [*numeric_cols, *location_encoding.columns], keep=["id"]
            ),
            output_dir / "scoring",
        )
        summary_df = requests_df.select(
            "id",
            format_month(col("month")).alias("month"),
            *SHOP_ITEM_KEYS,
            "shop_terms",
            location_encoding.active().alias("loc_indicator"),
            location_encoding.position().alias("loc_position"),
            lit(len(location_encoding.levels)).alias("n_indicators"),
        )
        write_table(summary_df, output_dir / "summary")

    return read_table(
        run.publish(output, "aligned_request_features", write) / "summary"
    )


def random_split(
    spark: SparkSession,
    data: DataPaths,
    output: str | None = None,
    *,
    scope: Scope = DEFAULT_SCOPE,
    test_share: float = TEST_SHARE,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Return each seasonal example's label and ``is_test`` flag from a reproducible random split.

    Writes ``examples``, with the label and a ``features`` array, partitioned by ``is_test``.
    """
    run = RunContext(spark, data, scope)
    season = SeasonalWindow(scope)

    def write(output_dir: SharedPath) -> None:
        examples_df = season.past_years(season.matrix(run.history)).select(
            *SHOP_ITEM_YEAR_KEYS,
            array(*season.features).alias("features"),
            col(season.label).alias("label"),
        )
        split_df = with_random_holdout(
            examples_df, SHOP_ITEM_YEAR_KEYS, test_share, seed
        )
        write_table(split_df, output_dir / "examples", partition_by=["is_test"])

    output_dir = run.publish(
        output, "random_split", write, test_share=test_share, seed=seed
    )
    return read_table(output_dir / "examples").drop("features")


def time_split(
    spark: SparkSession,
    data: DataPaths,
    *,
    scope: Scope = DEFAULT_SCOPE,
    test_periods: int = 1,
) -> DataFrame:
    """Return monthly units with the latest months flagged ``is_test``, for out-of-time testing."""
    monthly_df = materialize(monthly_units(RunContext(spark, data, scope).history))
    return with_temporal_holdout(monthly_df, test_periods).select(
        year_month(col("period")).alias("year_month"),
        *SHOP_ITEM_KEYS,
        "item_cnt_month",
        "period_no",
        "is_test",
    )


def standard_scale(
    spark: SparkSession,
    data: DataPaths,
    output: str | None = None,
    *,
    scope: Scope = BOOSTING_SCOPE,
) -> DataFrame:
    """Standardize the seasonal examples to z-scores, inverse-transforming the label as a round-trip check.

    Writes the unscaled ``examples``, and the fitted means and standard deviations as ``scaler.json``.
    """
    run = RunContext(spark, data, scope)
    season = SeasonalWindow(scope)

    def write(output_dir: SharedPath) -> None:
        examples_df = write_table(
            season.past_years(season.matrix(run.history)), output_dir / "examples"
        )
        (output_dir / "scaler.json").write_json(
            Scaler.standard(examples_df, season.columns).to_json()
        )

    output_dir = run.publish(output, "standard_scale", write)
    scaler = Scaler(**(output_dir / "scaler.json").read_json())
    return read_table(output_dir / "examples").select(
        *SHOP_ITEM_YEAR_KEYS,
        *(
            scaler.scaled(name).alias(f"z{i:02d}")
            for i, name in enumerate(season.columns, 1)
        ),
        scaler.restored(scaler.scaled(season.label), season.label).alias(
            "restored_label"
        ),
    )


def minmax_scale(
    spark: SparkSession, data: DataPaths, *, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Min-max scale the seasonal examples, fitting on the 80% training split; test rows may fall outside [0, 1]."""
    examples = SeasonalExamples.of(RunContext(spark, data, scope).history, scope)
    columns = examples.season.columns
    scaler = Scaler.min_max(training_rows(examples.split), columns)
    scaled_cols = [
        scaler.scaled(name).alias(f"s{i:02d}")
        for i, name in enumerate(columns, start=1)
    ]
    return examples.split.select(*SHOP_ITEM_YEAR_KEYS, "is_test", *scaled_cols)


def minmax_sequences(
    spark: SparkSession,
    data: DataPaths,
    output: str | None = None,
    *,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Min-max scale each request's year-to-date sequence with a scaler fitted on past years.

    Writes ``sequences``, with one array per request in chronological order, and the fitted
    ``scaler.json``, which also covers the target month.
    """
    run = RunContext(spark, data, scope)
    season = SeasonalWindow(scope)

    def write(output_dir: SharedPath) -> None:
        examples = SeasonalExamples.of(run.history, scope)
        scaler = Scaler.min_max(examples.split, season.columns)
        requests_df = examples.features_of(run.requests)
        sequences_df = requests_df.select(
            "id", scaler.vector(season.features).alias("sequence")
        )
        write_table(sequences_df, output_dir / "sequences")
        (output_dir / "scaler.json").write_json(scaler.to_json())

    sequences_df = read_table(
        run.publish(output, "minmax_sequences", write) / "sequences"
    )
    step_cols = [
        col("sequence")[step].alias(f"s{step + 1:02d}")
        for step in range(len(season.features))
    ]
    return sequences_df.select("id", *step_cols)

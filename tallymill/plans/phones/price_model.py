"""Linear regression model that predicts launch price from the specifications, company and processor."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer, lit

from tallymill.functions.names import snake_case
from tallymill.operators.charts import density_curve, histogram, scatter_points
from tallymill.operators.cleaning import FillValues, fill_missing
from tallymill.operators.correlation import correlation_matrix
from tallymill.operators.features import ColumnRoles, min_max_scale
from tallymill.operators.ordering import custom_sort_key, preview
from tallymill.operators.profiling import schema_profile
from tallymill.operators.quartiles import box_stats, describe_numeric
from tallymill.operators.regression import (
    LinearModel,
    actual_vs_predicted,
    feature_importance,
    fit_linear,
    regression_metrics,
)
from tallymill.operators.relations import count_by
from tallymill.operators.splitting import train_test_split
from tallymill.parallel import run_concurrently
from tallymill.plans.phones.cleaning import (
    MODEL_NUMERIC_COLUMNS,
    MODEL_RULES,
    Parser,
    clean_for_modelling,
    parse_numbers,
)
from tallymill.plans.phones.tables import (
    FILE_KEY,
    PRICE_COLUMNS,
    SPECS_KEY,
    spec_records,
    store_records,
)
from tallymill.sources.encodings import DEFAULT_ENCODINGS
from tallymill.sources.folders import scan_raw_files
from tallymill.sources.parquet import write_parquet
from tallymill.sources.raw_csv import split_files
from tallymill.sources.reports import write_reports

TARGET = "launched_price_usa"
CATEGORICAL_COLUMNS = ("company_name", "processor")
SCALED_COLUMNS = tuple(
    name for name in MODEL_NUMERIC_COLUMNS if name != "launched_year"
)
TEST_FRACTION = 0.2
SPLIT_SEED = 42


def assign_column_roles(
    cleaned_df: DataFrame, key_cols: Sequence[str] = SPECS_KEY, target: str = TARGET
) -> ColumnRoles:
    """Assign column roles, excluding all prices from the features.

    If ``target`` is missing, the first price column is used as the target.
    """
    return ColumnRoles.assign(
        cleaned_df, target, "price", CATEGORICAL_COLUMNS, key_cols
    )


def fit_price_model(
    cleaned_df: DataFrame, key_cols: Sequence[str] = SPECS_KEY, target: str = TARGET
) -> LinearModel:
    """Fit the price model on all input rows using unscaled features."""
    roles = assign_column_roles(cleaned_df, key_cols, target)
    return fit_linear(cleaned_df, roles.target, roles.numeric, roles.categorical)


def fit_with_holdout(
    cleaned_df: DataFrame, roles: ColumnRoles
) -> tuple[LinearModel, DataFrame]:
    """Fit on the training set only. Returns the model and each row's split, actual price and predicted price."""
    split_df = train_test_split(cleaned_df, roles.key, TEST_FRACTION, SPLIT_SEED)
    model = fit_linear(
        split_df.filter("data_split = 'train'"),
        roles.target,
        roles.numeric,
        roles.categorical,
    )
    actual = col(roles.target).alias("actual")
    return model, model.predict(split_df).select(
        *roles.key, "data_split", actual, "predicted"
    )


def score_records(
    records_df: DataFrame, model: LinearModel, fill_values: FillValues
) -> DataFrame:
    """Parse and score raw records, adding ``actual``, ``predicted`` and the residual ``gap``.

    Missing features are imputed with the values learned during training, so each record is scored independently.
    """
    parsed_df = parse_numbers(records_df).withColumn("actual", col(TARGET))
    scored_df = model.predict(fill_missing(parsed_df, fill_values))
    return scored_df.withColumn("gap", col("actual") - col("predicted"))


def run_price_model(
    spark: SparkSession,
    files_path: str,
    out_dir: str,
    encodings: Sequence[str] = DEFAULT_ENCODINGS,
) -> DataFrame:
    """Ingest files of any size and run :func:`train_and_evaluate` on the fifteen standard columns.

    The target is the USA price or, if no file has it, the first of ``PRICE_COLUMNS`` present in any file.
    """
    chunks_df = split_files(scan_raw_files(spark, files_path), encodings)
    records_df = store_records(spec_records(chunks_df), f"{out_dir}/records")
    roles = assign_column_roles(
        parse_numbers(records_df),
        FILE_KEY,
        _resolve_target_column(chunks_df, records_df),
    )
    return train_and_evaluate(records_df, MODEL_RULES, roles, SCALED_COLUMNS, out_dir)


def train_and_evaluate(
    records_df: DataFrame,
    rules: Mapping[str, Parser],
    roles: ColumnRoles,
    cols_to_scale: Sequence[str],
    out_dir: str,
) -> DataFrame:
    """Clean raw records using ``rules``, then train and evaluate the model on an 80/20 train/test split.

    Returns each cleaned record's split, actual price and predicted price, along with the test metrics.
    Writes the Parquet tables ``cleaned``, ``scaled`` and ``predictions`` to ``out_dir``, and CSV reports to
    ``out_dir/reports``. Imputation runs before the split, so there is minor test set leakage into the fill values.
    """
    cleaned_df = write_parquet(
        clean_for_modelling(records_df, FILE_KEY, rules).rows, f"{out_dir}/cleaned"
    )
    evaluation_df, *_ = run_concurrently(
        records_df.sparkSession,
        [
            lambda: _evaluate(cleaned_df, roles, out_dir),
            lambda: _write_data_reports(
                records_df, cleaned_df, list(rules), roles.target, out_dir
            ),
            lambda: write_parquet(
                min_max_scale(cleaned_df, cols_to_scale), f"{out_dir}/scaled"
            ),
        ],
    )
    return evaluation_df


def _resolve_target_column(chunks_df: DataFrame, records_df: DataFrame) -> str:
    headers_df = chunks_df.filter("at_start").select(
        explode_outer("header").alias("cell")
    )
    for name in dict.fromkeys([TARGET, *PRICE_COLUMNS]):
        if (
            not records_df.dropna(subset=name).isEmpty()
            or not headers_df.filter(snake_case(col("cell")) == name).isEmpty()
        ):
            return name
    if records_df.isEmpty():
        return TARGET
    raise ValueError("no file has a price column to predict")


def _write_data_reports(
    records_df: DataFrame,
    cleaned_df: DataFrame,
    numeric_cols: list[str],
    target: str,
    out_dir: str,
) -> None:
    reports = {
        "raw_first_records": lambda: preview(records_df, FILE_KEY),
        "raw_columns": lambda: schema_profile(records_df.drop(*FILE_KEY)),
        "cleaned_first_records": lambda: preview(cleaned_df, FILE_KEY),
        "summary": lambda: describe_numeric(cleaned_df, numeric_cols).orderBy(
            custom_sort_key("column_name", numeric_cols)
        ),
        "correlations": lambda: correlation_matrix(cleaned_df, numeric_cols).coalesce(
            1
        ),
        "price_histogram": lambda: histogram(cleaned_df, target),
        "price_density": lambda: density_curve(cleaned_df, target),
    }
    if "battery_capacity" in numeric_cols:
        group_cols = ["company_name"] if "company_name" in cleaned_df.columns else []
        reports["battery_boxes"] = lambda: box_stats(
            cleaned_df, "battery_capacity", group_cols
        )
        reports["battery_price_points"] = lambda: scatter_points(
            cleaned_df, "battery_capacity", target, group_cols
        )
    write_reports(cleaned_df.sparkSession, reports, f"{out_dir}/reports")


def _evaluate(cleaned_df: DataFrame, roles: ColumnRoles, out_dir: str) -> DataFrame:
    model, scored_df = fit_with_holdout(cleaned_df, roles)
    predictions_df = write_parquet(scored_df, f"{out_dir}/predictions")
    test_df = predictions_df.filter("data_split = 'test'")
    metrics_df = regression_metrics(test_df)
    reports = {
        "split_sizes": lambda: count_by(predictions_df, ["data_split"]),
        "test_metrics": lambda: metrics_df,
        "test_predictions": lambda: actual_vs_predicted(test_df),
        "coefficients": lambda: model.coefficients().orderBy("feature_name"),
        "feature_importance": lambda: feature_importance(model),
    }
    write_reports(cleaned_df.sparkSession, reports, f"{out_dir}/reports")
    metrics = metrics_df.first()
    return predictions_df.withColumns(
        {f"test_{name}": lit(metrics[name]).cast("double") for name in ("mse", "r2")}
    )

"""Named queries over ``phone_specs``, ``spec_files`` and ``spec_uploads``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, grouping, lit, when

from tallymill.operators import (
    charts,
    cleaning,
    features,
    profiling,
    quartiles,
    regression,
)
from tallymill.operators.correlation import correlation_matrix
from tallymill.operators.ordering import preview
from tallymill.operators.splitting import train_test_split
from tallymill.plans.phones import explore, price_model, uploads
from tallymill.plans.phones.cleaning import (
    EXPLORE_MEASURES,
    MODEL_NUMERIC_COLUMNS,
    NOT_AVAILABLE,
    audit_rules,
    clean_for_exploration,
    clean_for_modelling,
    deduplicate,
    parse_numbers,
)
from tallymill.plans.phones.price_model import (
    CATEGORICAL_COLUMNS,
    TARGET,
    fit_price_model,
)
from tallymill.plans.phones.tables import (
    DATA_COLUMNS,
    FILE_KEY,
    PHONE_SPECS,
    PRICE_COLUMNS,
    SPECS_KEY,
    SPEC_FILES,
    SPEC_UPLOADS,
    ingest_spec_files,
)
from tallymill.scratch import materialize, scratch_path
from tallymill.sources.parquet import write_parquet
from tallymill.streaming.distinct_specs import DistinctSpecsStream

# Try Windows-1252 before Latin-1, because Latin-1 decodes any byte sequence.
UPLOAD_ENCODINGS = ("utf-8", "windows-1252", "latin-1")
UPLOAD_TARGET = "Launched Price (UK)"

_FITTED_COLUMNS = (
    TARGET,
    *CATEGORICAL_COLUMNS,
    *(name for name in MODEL_NUMERIC_COLUMNS if name not in PRICE_COLUMNS),
)


def _materialize_model_input(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize ``columns`` of the model input (all by default) for reuse across multiple passes."""
    return materialize(phone_model_clean(spark, data_dir).select(*columns or "*"))


def spec_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all spec files into a table and return the valid records."""
    return ingest_spec_files(
        SPEC_FILES.read(spark, data_dir), scratch_path(spark, "spec-records")
    )


def spec_files_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all spec files as a stream and return each distinct record with its occurrence count."""
    job = DistinctSpecsStream(spark, scratch_path(spark, "distinct-specs"))
    return job.catch_up(SPEC_FILES.stream(spark, SPEC_FILES.path(data_dir)))


def phone_explore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run exploratory analysis on the spec files and return summary statistics for the nine cleaned measures."""
    return explore.run_exploration(
        spark, SPEC_FILES.path(data_dir), scratch_path(spark, "exploration")
    )


def phone_price_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the price model on the spec files and return per-record predictions and test metrics."""
    return price_model.run_price_model(
        spark, SPEC_FILES.path(data_dir), scratch_path(spark, "price-model")
    )


def spec_files_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records rejected from spec files and uploads, with their file, record number and rejection reason."""
    file_rejects_df, upload_rejects_df = (
        uploads.rejected_records(spark, table.path(data_dir)).select(
            lit(table.name).alias("source_table"), "*"
        )
        for table in (SPEC_FILES, SPEC_UPLOADS)
    )
    return file_rejects_df.union(upload_rejects_df)


def upload_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploaded files into a table and return their headers and valid records as arrays of fields."""
    return uploads.load_uploads(
        spark,
        SPEC_UPLOADS.path(data_dir),
        scratch_path(spark, "uploads"),
        UPLOAD_ENCODINGS,
    )


def upload_explore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run exploratory analysis on the uploads and return summary statistics for each available measure and price."""
    out_dir = scratch_path(spark, "exploration")
    return uploads.explore_uploads(
        spark, SPEC_UPLOADS.path(data_dir), out_dir, UPLOAD_ENCODINGS
    )


def upload_price_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a UK price model on the uploaded files and return per-record predictions and test metrics."""
    out_dir = scratch_path(spark, "price-model")
    return uploads.train_on_uploads(
        spark, SPEC_UPLOADS.path(data_dir), out_dir, UPLOAD_ENCODINGS, UPLOAD_TARGET
    )


def phone_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of ``phone_specs``."""
    return preview(PHONE_SPECS.read(spark, data_dir), SPECS_KEY)


def phone_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, data type and null count of each raw data column."""
    return profiling.schema_profile(
        PHONE_SPECS.read(spark, data_dir).select(*DATA_COLUMNS)
    )


def phone_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate records in the raw data."""
    return profiling.duplicate_count(
        PHONE_SPECS.read(spark, data_dir).select(*DATA_COLUMNS)
    )


def phone_distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts for each raw column and for whole records."""
    return profiling.distinct_estimates(
        PHONE_SPECS.read(spark, data_dir).select(*DATA_COLUMNS)
    )


def phone_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw sheet without its ``Not available`` cells and repeated records."""
    return deduplicate(PHONE_SPECS.read(spark, data_dir))


def phone_incomplete_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices of records with a missing price in at least one market."""
    specs_df = PHONE_SPECS.read(spark, data_dir)
    price_cols = cleaning.select_columns(specs_df, contains="price").columns
    prices_df = cleaning.sentinels_to_null(
        specs_df.select(*SPECS_KEY, *price_cols), ["", NOT_AVAILABLE]
    )
    incomplete_df = cleaning.filter_missing(prices_df, price_cols, keep=True)
    return incomplete_df.withColumn(
        "missing_count", cleaning.count_row_nulls(price_cols)
    )


def phone_parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse quantities and prices as numbers, without imputing values or dropping records."""
    return parse_numbers(PHONE_SPECS.read(spark, data_dir))


def phone_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values on which the exploration and modelling parsers fail or disagree."""
    return audit_rules(PHONE_SPECS.read(spark, data_dir))


def phone_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and fill value for each parsed column."""
    return cleaning.fill_value_report(
        phone_parse_numbers(spark, data_dir).select(*DATA_COLUMNS)
    )


def phone_pairwise_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between numeric columns before imputation, using pairwise complete records."""
    return correlation_matrix(
        phone_parse_numbers(spark, data_dir), MODEL_NUMERIC_COLUMNS
    )


def phone_describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the parsed numeric columns in a single pass, with approximate quartiles."""
    return quartiles.describe_numeric(
        phone_parse_numbers(spark, data_dir), MODEL_NUMERIC_COLUMNS, exact=False
    )


def price_box_by_company_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for parsed prices by company and market, using approximate quartiles."""
    specs_df = PHONE_SPECS.read(spark, data_dir).select("company_name", *PRICE_COLUMNS)
    parsed_df = materialize(parse_numbers(specs_df.filter("company_name IS NOT NULL")))
    prices_df = parsed_df.unpivot(
        "company_name", list(PRICE_COLUMNS), "column_name", "price"
    )
    return quartiles.box_stats(
        prices_df, "price", ["company_name", "column_name"], exact=False
    )


def phone_explore_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exploration dataset: the nine measures for each distinct record, with nulls mean-imputed."""
    return clean_for_exploration(PHONE_SPECS.read(spark, data_dir))


def phone_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the nine exploration measures."""
    return correlation_matrix(
        phone_explore_clean(spark, data_dir), list(EXPLORE_MEASURES)
    ).drop("pair_count")


def weight_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of weight in the exploration dataset, with 20 equal-width bins."""
    weights_df = clean_for_exploration(
        PHONE_SPECS.read(spark, data_dir), measures=["weight"]
    )
    return charts.histogram(weights_df, "weight")


def weight_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the density curve to overlay on the weight histogram."""
    weights_df = clean_for_exploration(
        PHONE_SPECS.read(spark, data_dir), measures=["weight"]
    )
    return charts.density_curve(weights_df, "weight").withColumnRenamed(
        "value", "weight"
    )


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the USA price in the exploration dataset."""
    prices_df = clean_for_exploration(
        PHONE_SPECS.read(spark, data_dir), measures=["usa_price"]
    )
    return quartiles.box_stats(prices_df, "usa_price")


def price_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct exploration scatter points for USA price against weight, RAM, battery and screen size."""
    measures = ["usa_price", *explore.PRICE_FACTORS]
    cleaned_df = clean_for_exploration(
        PHONE_SPECS.read(spark, data_dir), measures=measures
    )
    points_df = explore.price_points(cleaned_df, first_of="line_no")
    return points_df.select(
        "measure_name", "first_line_no", "x_value", "usa_price", "row_count"
    )


def phone_model_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input by parsing, imputing and then deduplicating ``phone_specs``."""
    return clean_for_modelling(PHONE_SPECS.read(spark, data_dir)).rows


def phone_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the model input, with exact quartiles."""
    return quartiles.describe_numeric(
        phone_model_clean(spark, data_dir), MODEL_NUMERIC_COLUMNS
    )


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the USA price in the model input, with 20 equal-width bins."""
    return charts.histogram(_materialize_model_input(spark, data_dir, TARGET), TARGET)


def price_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the density curve of the USA price in the model input."""
    density_df = charts.density_curve(
        _materialize_model_input(spark, data_dir, TARGET), TARGET
    )
    return density_df.withColumnRenamed("value", "price")


def battery_box_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for battery capacity by company."""
    df = phone_model_clean(spark, data_dir).filter("company_name IS NOT NULL")
    return quartiles.box_stats(df, "battery_capacity", ["company_name"])


def battery_outliers_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return devices whose battery capacity falls outside their company's IQR fences."""
    df = _materialize_model_input(
        spark, data_dir, "line_no", "company_name", "battery_capacity"
    )
    return quartiles.box_outliers(df.dropna(), "battery_capacity", ["company_name"])


def battery_price_points_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct scatter points for price against battery capacity by company, with record counts."""
    df = phone_model_clean(spark, data_dir)
    return charts.scatter_points(df, "battery_capacity", TARGET, ["company_name"])


def battery_price_grid_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of price against battery capacity by company, on a 50x50 grid."""
    df = _materialize_model_input(
        spark, data_dir, "company_name", "battery_capacity", TARGET
    )
    grid_df = charts.scatter_grid(df, "battery_capacity", TARGET, ["company_name"])
    return grid_df.withColumnsRenamed(
        {"x_cell": "battery_cell", "y_cell": "price_cell"}
    )


def phone_min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input with measurements and prices min-max scaled to [0, 1]."""
    return features.min_max_scale(
        _materialize_model_input(spark, data_dir), price_model.SCALED_COLUMNS
    )


def phone_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model input with company and processor one-hot encoded; return each record's active indicators."""
    df = _materialize_model_input(spark, data_dir)
    encoder = features.OneHot.fit(df, CATEGORICAL_COLUMNS)
    return write_parquet(encoder.encode(df), scratch_path(spark, "encoded")).select(
        "line_no",
        col("company_name_indicator").alias("company_indicator"),
        col("company_name_index").alias("company_index"),
        "processor_indicator",
        "processor_index",
        lit(encoder.width).alias("indicator_count"),
    )


def phone_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each record's feature vector and target; return the role of each column and indicator."""
    df = _materialize_model_input(spark, data_dir)
    roles = price_model.assign_column_roles(df)
    encoder = features.OneHot.fit(df, CATEGORICAL_COLUMNS)
    write_parquet(
        features.features_and_target(df, roles, encoder),
        scratch_path(spark, "features"),
    )
    return features.describe_roles(roles, encoder, sibling_role="other_price")


def phone_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each model input record to the training or test set using an 80/20 split."""
    keys_df = _materialize_model_input(spark, data_dir, *SPECS_KEY)
    return train_test_split(
        keys_df, SPECS_KEY, price_model.TEST_FRACTION, price_model.SPLIT_SEED
    )


def price_regression_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the price model on the full model input and return its coefficients."""
    return fit_price_model(
        _materialize_model_input(spark, data_dir, *_FITTED_COLUMNS)
    ).coefficients()


def price_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price model's top ten features by absolute coefficient."""
    return regression.feature_importance(
        fit_price_model(_materialize_model_input(spark, data_dir, *_FITTED_COLUMNS))
    )


def price_fit_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price model's in-sample fit metrics, per company and overall."""
    df = _materialize_model_input(spark, data_dir, *_FITTED_COLUMNS)
    group_kind = (
        when(grouping("company_name") == 1, "all")
        .otherwise("company")
        .alias("group_kind")
    )
    metrics_df = (
        fit_price_model(df)
        .predict(df)
        .rollup("company_name")
        .agg(*regression.fit_metrics(TARGET), group_kind)
    )
    return metrics_df.filter("mse IS NOT NULL").select(
        "group_kind", *metrics_df.columns[:-1]
    )


def price_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training set and return actual and predicted prices for the 20% holdout set."""
    df = _materialize_model_input(spark, data_dir, *SPECS_KEY, *_FITTED_COLUMNS)
    _, predictions_df = price_model.fit_with_holdout(
        df, price_model.assign_column_roles(df)
    )
    return regression.actual_vs_predicted(
        predictions_df.filter("data_split = 'test'").drop("data_split")
    )


def price_score_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the spec file records using the model and fill values learned from ``phone_specs``."""
    training_data = clean_for_modelling(PHONE_SPECS.read(spark, data_dir))
    model = fit_price_model(materialize(training_data.rows.select(*_FITTED_COLUMNS)))
    scored_df = price_model.score_records(
        spec_files_ingest(spark, data_dir), model, training_data.fill_values
    )
    return scored_df.select(*FILE_KEY, "actual", "predicted", "gap")

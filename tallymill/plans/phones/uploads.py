"""Load, explore and train on uploaded CSV files of any size, discovering their columns at runtime.

Headers may be empty or differ only in case, so each is mapped to a normalized column name such as
``launched_price_uk``. The ``columns`` report records the mapping.
"""

import re
from collections.abc import Mapping, Sequence
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymill.functions.cells import inferred_type
from tallymill.functions.evaluation import prevent_filter_pushdown
from tallymill.functions.numbers import to_number
from tallymill.operators.features import ColumnRoles
from tallymill.plans.phones.cleaning import (
    EXPLORE_MEASURES,
    MODEL_RULES,
    parse_model_price,
)
from tallymill.plans.phones.explore import explore_records
from tallymill.plans.phones.price_model import (
    CATEGORICAL_COLUMNS,
    SCALED_COLUMNS,
    train_and_evaluate,
)
from tallymill.plans.phones.tables import FILE_KEY, store_records
from tallymill.sources.csv import csv_sink
from tallymill.sources.encodings import DEFAULT_ENCODINGS
from tallymill.sources.folders import scan_raw_files
from tallymill.sources.local import local_table
from tallymill.sources.raw_csv import (
    header_names,
    read_cells,
    read_records,
    renamed_by,
    split_files,
)

PRICE_HEADER_KEYWORD = "Price"
DEFAULT_TARGET = "Launched Price (USA)"

# Headers referenced by cleaning rules or charts. Any other spelling is treated as a separate column.
KNOWN_HEADERS = (
    "Company Name",
    "Mobile Weight",
    "RAM",
    "Front Camera",
    "Back Camera",
    "Processor",
    "Battery Capacity",
    "Screen Size",
    *(
        f"Launched Price ({market})"
        for market in ("Pakistan", "India", "China", "USA", "Dubai")
    ),
)

# Columns that the jobs add.
_RESERVED_COLUMNS = (
    *FILE_KEY,
    "reject_reason",
    "rejected_text",
    "status",
    "data_split",
    "predicted",
    *EXPLORE_MEASURES,
)
_PREDICTIONS_SCHEMA = """file_name string, record_no bigint, data_split string, actual double, predicted double,
    test_mse double, test_r2 double"""


def load_uploads(
    spark: SparkSession,
    files_path: str,
    out_dir: str,
    encodings: Sequence[str] = DEFAULT_ENCODINGS,
) -> DataFrame:
    """Overwrite ``out_dir/records`` with each header and record as an array of cells; return the accepted rows.

    Each file is decoded with the first of ``encodings`` that succeeds. If none does, the error names the file
    and the existing table is left unchanged. Rejected records are quarantined in ``status=rejected``.
    """
    splits = split_files(scan_raw_files(spark, files_path), encodings)
    # Evaluate every header so that an undecodable file fails before the table is overwritten.
    splits.filter("at_start").agg(F.count("header")).collect()
    return store_records(read_cells(splits), f"{out_dir}/records")


def rejected_records(
    spark: SparkSession, files_path: str, encodings: Sequence[str] = DEFAULT_ENCODINGS
) -> DataFrame:
    """Return the ``file_name``, ``record_no`` and ``reason`` of each record that a load would reject."""
    records = read_records(
        split_files(scan_raw_files(spark, files_path), encodings), names=()
    )
    return records.select(
        *FILE_KEY, prevent_filter_pushdown(col("reject_reason")).alias("reason")
    ).dropna()


def explore_uploads(
    spark: SparkSession,
    files_path: str,
    out_dir: str,
    encodings: Sequence[str] = DEFAULT_ENCODINGS,
) -> DataFrame:
    """Profile weight, RAM, screen size, battery capacity and every column with ``Price`` in its header.

    Returns summary statistics, keyed by ``header_name``, for those columns present in at least one file.
    """
    records, headers = _load_upload_records(spark, files_path, out_dir, encodings)
    source_columns = {
        measure: name for measure, name in EXPLORE_MEASURES.items() if name in headers
    }
    source_columns |= {
        name: name
        for name in _find_price_columns(headers)
        if name not in source_columns.values()
    }
    _write_column_report(
        spark,
        headers,
        {name: f"measure {measure}" for measure, name in source_columns.items()},
        out_dir,
    )
    summary = explore_records(records, source_columns, out_dir)
    to_header = renamed_by(
        {measure: headers[name] for measure, name in source_columns.items()}
    )
    stat_columns = summary.drop("column_name", "parsed_count").columns
    return summary.select(
        to_header(col("column_name")).alias("header_name"),
        "parsed_count",
        *stat_columns,
    )


def train_on_uploads(
    spark: SparkSession,
    files_path: str,
    out_dir: str,
    encodings: Sequence[str] = DEFAULT_ENCODINGS,
    target: str = DEFAULT_TARGET,
) -> DataFrame:
    """Train a model to predict the price with header ``target`` from numeric columns, company and processor.

    Prices are never used as features. If ``target`` is missing, falls back to the first price column in file name
    and header order. Raises ``ValueError`` if there are records but no price column. A column without a parsing
    rule is treated as numeric if all its values are numeric.
    """
    records, headers = _load_upload_records(spark, files_path, out_dir, encodings)
    price_columns = _find_price_columns(headers)
    if not price_columns:
        if records.isEmpty():
            return local_table(spark, [], _PREDICTIONS_SCHEMA)
        raise ValueError("no file has a price column to predict")
    target_column = next(
        (name for name in price_columns if headers[name] == target), price_columns[0]
    )
    categorical = tuple(name for name in CATEGORICAL_COLUMNS if name in headers)
    known_rules = {
        name: MODEL_RULES[name] for name in SCALED_COLUMNS if name in headers
    } | dict.fromkeys(price_columns, parse_model_price)
    extra_columns = [
        name for name in headers if name not in (*known_rules, *categorical)
    ]
    types = (
        records.agg(
            *(inferred_type(col(name)).alias(name) for name in extra_columns)
        ).first()
        if extra_columns
        else {}
    )
    rules = known_rules | {
        name: to_number for name in extra_columns if types[name] != "string"
    }

    numeric = tuple(name for name in rules if name not in price_columns)
    text = tuple(n for n in extra_columns if n not in rules)
    roles = ColumnRoles(
        target_column,
        numeric,
        categorical,
        FILE_KEY,
        tuple(n for n in price_columns if n != target_column),
        text,
    )
    column_usage = (
        dict.fromkeys(numeric, "numeric feature")
        | dict.fromkeys(categorical, "indicators")
        | {target_column: "target"}
    )
    _write_column_report(spark, headers, column_usage, out_dir)
    return train_and_evaluate(records, rules, roles, list(known_rules), out_dir)


def map_headers_to_columns(headers: Sequence[str]) -> dict[str, str]:
    """Map each header to a unique normalized column name. Names used by the rules are reserved for known headers."""
    column_names = {header: _normalize_header(header) for header in KNOWN_HEADERS}
    used_names = {*column_names.values(), *_RESERVED_COLUMNS}
    for header in headers:
        if header not in column_names:
            candidates = chain(
                [_normalize_header(header)],
                (f"{_normalize_header(header)}_{suffix}" for suffix in count(2)),
            )
            column_names[header] = next(
                name for name in candidates if name not in used_names
            )
            used_names.add(column_names[header])
    return {header: column_names[header] for header in headers}


def _normalize_header(header: str) -> str:
    return "_".join(re.findall("[a-z0-9]+", header.lower())) or "column"


def _load_upload_records(
    spark: SparkSession, files_path: str, out_dir: str, encodings: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Store all records with one column per distinct header; return the accepted ones and a column-to-header map."""
    splits = split_files(scan_raw_files(spark, files_path), encodings)
    column_names = map_headers_to_columns(header_names(splits))
    records = store_records(
        read_records(splits, list(column_names.values()), renamed_by(column_names)),
        f"{out_dir}/records",
    )
    return records, {name: header for header, name in column_names.items()}


def _find_price_columns(headers: Mapping[str, str]) -> list[str]:
    return [name for name, header in headers.items() if PRICE_HEADER_KEYWORD in header]


def _write_column_report(
    spark: SparkSession,
    headers: Mapping[str, str],
    column_usage: Mapping[str, str],
    out_dir: str,
) -> None:
    rows = [(name, header, column_usage.get(name)) for name, header in headers.items()]
    report_df = local_table(
        spark, rows, "column_name string, header_name string, used_as string"
    )
    csv_sink(report_df.coalesce(1), f"{out_dir}/reports/columns")

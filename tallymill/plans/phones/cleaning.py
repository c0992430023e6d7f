"""Two cleaning pipelines that parse raw phone specs into numbers: one for exploration, one for modelling.

They differ in their parsing rules and in the order of their steps, and both differences affect the results.
Columns missing from the input are skipped.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from tallymill.functions.evaluation import prevent_filter_pushdown
from tallymill.functions.numbers import clean_numeric, first_integer, to_number
from tallymill.operators.cleaning import (
    FillValues,
    drop_duplicate_rows,
    fill_missing,
    impute_mean,
    learn_fill_values,
    sentinels_to_null,
)
from tallymill.operators.relations import count_by
from tallymill.parallel import repartition_small_scan
from tallymill.plans.phones.tables import MARKETS, PRICE_COLUMNS, SPECS_KEY
from tallymill.scratch import materialize

Parser = Callable[[Column], Column]

NOT_AVAILABLE = "Not available"

# Currency codes and separators that the exploration rules strip from prices.
PRICE_STRIP_TOKENS = ("PKR", "INR", "CNY", "USD", "AED", ",", " ")

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_parse_memory = partial(clean_numeric, strip=f"GB|g|,|{_WHITESPACE_PATTERN}")
parse_explore_price = partial(
    clean_numeric, replace=dict.fromkeys(PRICE_STRIP_TOKENS, "")
)
parse_model_price = partial(clean_numeric, strip=r"[^\d.]+")

# Weights are truncated to integers. Battery capacities with a comma ("3,600mAh") and prices with "$" parse to null.
EXPLORE_RULES: Mapping[str, Parser] = {
    "mobile_weight": partial(clean_numeric, strip=r"[^\d.]+", extract=r"(\d+)"),
    "ram": _parse_memory,
    "screen_size": partial(clean_numeric, strip=f"inches|\"|'|{_WHITESPACE_PATTERN}"),
    "battery_capacity": partial(
        clean_numeric, strip=f"mAh|{_WHITESPACE_PATTERN}", extract=r"(\d+,?)"
    ),
    **dict.fromkeys(PRICE_COLUMNS, parse_explore_price),
}

# Screen sizes written as 6.1" parse to null, and the sign is stripped from prices.
MODEL_RULES: Mapping[str, Parser] = {
    "mobile_weight": partial(clean_numeric, replace={"g": ""}),
    "ram": _parse_memory,
    "front_camera": first_integer,
    "back_camera": first_integer,
    "battery_capacity": partial(clean_numeric, replace={"mAh": "", ",": ""}),
    "screen_size": partial(clean_numeric, replace={" inches": ""}),
    **dict.fromkeys(PRICE_COLUMNS, parse_model_price),
    "launched_year": to_number,
}

# Maps each exploration measure to its source column.
EXPLORE_MEASURES = {
    "weight": "mobile_weight",
    "ram_gb": "ram",
    "screen_size_inches": "screen_size",
    "battery_mah": "battery_capacity",
    **{f"{market}_price": f"launched_price_{market}" for market in MARKETS},
}

MODEL_NUMERIC_COLUMNS = tuple(MODEL_RULES)


def deduplicate(specs_df: DataFrame, key_cols: Sequence[str] = SPECS_KEY) -> DataFrame:
    """Turn ``Not available`` into null, then keep the first of each set of equal records."""
    return drop_duplicate_rows(sentinels_to_null(specs_df, [NOT_AVAILABLE]), key_cols)


def parse_measures(
    specs_df: DataFrame, key_cols: Sequence[str], source_cols: Mapping[str, str]
) -> DataFrame:
    """Deduplicate, parse the measures in ``source_cols`` and materialize them with the key columns.

    Columns without a parsing rule are parsed as prices.
    """
    exprs = [
        EXPLORE_RULES.get(source, parse_explore_price)(col(source)).alias(name)
        for name, source in source_cols.items()
    ]
    return materialize(deduplicate(specs_df, key_cols).select(*key_cols, *exprs))


def clean_for_exploration(
    specs_df: DataFrame,
    key_cols: Sequence[str] = SPECS_KEY,
    measures: Sequence[str] = tuple(EXPLORE_MEASURES),
) -> DataFrame:
    """Deduplicate, then parse and mean-impute ``measures``. Returns the key columns and the measures."""
    source_cols = {
        name: EXPLORE_MEASURES[name]
        for name in measures
        if EXPLORE_MEASURES[name] in specs_df.columns
    }
    return impute_mean(
        parse_measures(specs_df, key_cols, source_cols), list(source_cols)
    )


def parse_numbers(
    specs_df: DataFrame, rules: Mapping[str, Parser] = MODEL_RULES
) -> DataFrame:
    """Replace quantity and price columns with their parsed numeric values. Currencies are not converted."""
    exprs = {
        name: parser(col(name))
        for name, parser in rules.items()
        if name in specs_df.columns
    }
    return repartition_small_scan(specs_df).withColumns(exprs)


@dataclass(frozen=True)
class ModelDataset:
    """The cleaned ``rows`` and the ``fill_values`` to reuse when imputing new records."""

    rows: DataFrame
    fill_values: FillValues


def clean_for_modelling(
    specs_df: DataFrame,
    key_cols: Sequence[str] = SPECS_KEY,
    rules: Mapping[str, Parser] = MODEL_RULES,
) -> ModelDataset:
    """Parse numeric columns, impute nulls with means and modes, then deduplicate.

    Deduplication runs last so that duplicates contribute to the means and modes.
    """
    parsed_df = materialize(parse_numbers(specs_df, rules))
    fill_values = learn_fill_values(parsed_df.drop(*key_cols))
    return ModelDataset(
        drop_duplicate_rows(fill_missing(parsed_df, fill_values), key_cols), fill_values
    )


def audit_rules(specs_df: DataFrame) -> DataFrame:
    """Return the distinct raw values that either rule set fails to parse or that the two parse differently.

    Values are grouped first, so each is parsed only once per column and rule set.
    """
    raw_values_df = specs_df.unpivot(
        [], list(EXPLORE_RULES), "column_name", "raw_text"
    ).dropna()
    return (
        count_by(raw_values_df, ["column_name", "raw_text"])
        .withColumn(
            "explore_value", prevent_filter_pushdown(_parse_cell_value(EXPLORE_RULES))
        )
        .withColumn(
            "model_value", prevent_filter_pushdown(_parse_cell_value(MODEL_RULES))
        )
        .filter("(explore_value = model_value) IS NOT TRUE")
        .select("column_name", "raw_text", "explore_value", "model_value", "row_count")
    )


def _parse_cell_value(rules: Mapping[str, Parser]) -> Column:
    """Build an expression that parses ``raw_text`` using the rule for its ``column_name``."""
    cols_by_parser = defaultdict(list)
    for col_name in EXPLORE_RULES:
        cols_by_parser[rules[col_name]].append(col_name)
    col_name, raw_text = col("column_name"), col("raw_text")
    return coalesce(
        *(
            when(col_name.isin(cols), parser(raw_text))
            for parser, cols in cols_by_parser.items()
        )
    )

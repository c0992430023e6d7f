"""Reference specification pipeline: a character-level CSV parser, plus cleaning and modelling in pandas and NumPy."""

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from tallymill.plans.phones.tables import DATA_COLUMNS, MARKETS, PRICE_COLUMNS

CATEGORICAL_COLUMNS = ["company_name", "model_name", "processor"]
NUMERIC_COLUMNS = [name for name in DATA_COLUMNS if name not in CATEGORICAL_COLUMNS]
FEATURE_COLUMNS = [name for name in NUMERIC_COLUMNS if name not in PRICE_COLUMNS]


def decode(content: bytes) -> tuple[str, str]:
    try:
        return "utf-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return "latin-1", content.decode("latin-1")


def split_records(text: str) -> Iterator[list[str] | None]:
    """Yield the fields of each CSV record, or ``None`` for a record with an unterminated quote."""
    pos = 0
    while pos < len(text):
        start = pos
        fields = [""]
        in_quotes = False
        at_field_start = True
        while pos < len(text) and (
            in_quotes or not text.startswith(("\n", "\r\n"), pos)
        ):
            char, pos = text[pos], pos + 1
            if in_quotes and text.startswith('""', pos - 1):
                fields[-1], pos = fields[-1] + '"', pos + 1
            elif char == '"' and (in_quotes or at_field_start):
                in_quotes = not in_quotes
            elif char == "," and not in_quotes:
                fields.append("")
            else:
                fields[-1] += char
            at_field_start = char == "," and not in_quotes
        if pos > start:
            yield None if in_quotes else fields
        pos += 2 if text.startswith("\r\n", pos) else 1


def numbers(
    values: pd.Series, remove: str = "(?!)", take: str = "(?s)(.*)"
) -> pd.Series:
    text = (
        values.astype("string")
        .str.replace(re.compile(remove), "", regex=True)
        .str.extract(take)[0]
    )
    return (
        pd.to_numeric(text.astype(object), errors="coerce")
        .astype(float)
        .replace([np.inf, -np.inf], np.nan)
    )


def clean_for_exploration(records: pd.DataFrame) -> pd.DataFrame:
    deduped = records.mask(records == "Not available", None).drop_duplicates(
        list(DATA_COLUMNS)
    )
    measures = pd.DataFrame(
        {
            "weight": numbers(deduped.mobile_weight, "[^0-9.]", "([0-9]+)"),
            "ram_gb": numbers(deduped.ram, r"[g,\s]|GB"),
            "screen_size_inches": numbers(deduped.screen_size, r"['\"\s]|inches"),
            "battery_mah": numbers(deduped.battery_capacity, r"\s|mAh", "([0-9]+,?)"),
            **{
                f"{m}_price": numbers(
                    deduped[f"launched_price_{m}"], "PKR|INR|CNY|USD|AED|[, ]"
                )
                for m in MARKETS
            },
        }
    )
    return measures.fillna(measures.mean())


def parse_specs(records: pd.DataFrame) -> pd.DataFrame:
    return records.assign(
        mobile_weight=numbers(records.mobile_weight, "g"),
        ram=numbers(records.ram, r"[g,\s]|GB"),
        front_camera=numbers(records.front_camera, take="([0-9]+)"),
        back_camera=numbers(records.back_camera, take="([0-9]+)"),
        battery_capacity=numbers(records.battery_capacity, "mAh|,"),
        screen_size=numbers(records.screen_size, " inches"),
        launched_year=records.launched_year.astype(float),
        **{name: numbers(records[name], "[^0-9.]") for name in PRICE_COLUMNS},
    )


def fill_values(parsed: pd.DataFrame) -> dict:
    modes = {
        name: min(parsed[name].mode())
        for name in CATEGORICAL_COLUMNS
        if parsed[name].notna().any()
    }
    return parsed[NUMERIC_COLUMNS].mean().dropna().to_dict() | modes


def clean_for_modelling(records: pd.DataFrame) -> pd.DataFrame:
    parsed = parse_specs(records)
    return (
        parsed.fillna(fill_values(parsed))
        .drop_duplicates(list(DATA_COLUMNS))
        .reset_index(drop=True)
    )


def build_design_matrix(df: pd.DataFrame) -> pd.DataFrame:
    one_hot = pd.get_dummies(df[["company_name", "processor"]], dtype=float)
    return pd.concat([df[FEATURE_COLUMNS].dropna(axis=1, how="all"), one_hot], axis=1)


def fit(features: pd.DataFrame, target: pd.Series) -> pd.Series:
    """Return the minimum-norm least-squares coefficients and the intercept, using SVD of the full matrix."""
    weights = np.linalg.lstsq(
        features - features.mean(), target - target.mean(), rcond=1e-11
    )[0]
    intercept = target.mean() - features.mean() @ weights
    return pd.Series([*weights, intercept], [*features.columns, "(intercept)"])


def predict(model: pd.Series, df: pd.DataFrame) -> pd.Series:
    return (
        build_design_matrix(df)
        .assign(**{"(intercept)": 1.0})
        .reindex(columns=model.index, fill_value=0.0)
        @ model
    )


def to_rows(df: pd.DataFrame) -> list[tuple]:
    """Convert a DataFrame to a list of tuples, with ``None`` for missing values."""
    return [
        tuple(None if pd.isna(value) else value for value in row)
        for row in df.itertuples(index=False)
    ]

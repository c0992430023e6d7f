"""Database-style constraint checks for tables that do not enforce constraints."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import char_length, coalesce, col, count, count_if, lit, when

from tallymill.functions.names import column, quoted


@dataclass(frozen=True)
class NotNull:
    """Require a column to be non-null. Empty strings are valid."""

    name: str

    def broken(self) -> Column:
        return column(self.name).isNull()


@dataclass(frozen=True)
class MaxLength:
    """Require strings to be at most ``limit`` code points long."""

    name: str
    limit: int

    def broken(self) -> Column:
        return char_length(column(self.name)) > self.limit


@dataclass(frozen=True)
class Unique:
    """Require non-null values to be unique. Each occurrence after the first is a violation."""

    name: str

    def violations(self, df: DataFrame) -> DataFrame:
        return _value_counts(df, self.name).select(col("rows") - 1)


@dataclass(frozen=True)
class ForeignKey:
    """Require non-null values to exist in column ``parent_key`` of ``parent``. Each orphan row is a violation."""

    name: str
    parent: DataFrame
    parent_key: str

    def violations(self, df: DataFrame) -> DataFrame:
        parent_keys_df = self.parent.select(
            column(self.parent_key).alias("value")
        ).distinct()
        return (
            _value_counts(df, self.name)
            .join(parent_keys_df, "value", "left_anti")
            .select("rows")
        )


# Row-level rules implement ``broken``, a predicate that is true for invalid rows. The other rules implement
# ``violations``, which returns a single column of counts to be summed.
RowRule = NotNull | MaxLength
Rule = RowRule | Unique | ForeignKey


def first_violation(rules: Mapping[str, RowRule]) -> Column:
    """Return the name of the first rule a row violates, or null if the row is valid."""
    return coalesce(
        *(when(rule.broken(), name) for name, rule in rules.items()), lit(None)
    )


def check_constraints(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Return one row per rule with ``rule_name``, ``checked_rows`` and ``violations``.

    All row-level rules are evaluated in a single pass. Uniqueness and foreign key rules use value counts,
    so skewed values are partially aggregated before the shuffle.
    """
    row_rules = {
        name: rule for name, rule in rules.items() if isinstance(rule, RowRule)
    }
    row_violation_counts = [
        count_if(rule.broken()).alias(name) for name, rule in row_rules.items()
    ]
    partial_counts = [
        df.agg(count("*").alias("checked_rows"), *row_violation_counts),
        *(
            rule.violations(df).toDF(name)
            for name, rule in rules.items()
            if name not in row_rules
        ),
    ]
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        partial_counts,
    )
    totals = [
        coalesce(F.sum(column(name)), lit(0)).alias(name)
        for name in ("checked_rows", *rules)
    ]
    counts_df = union_df.agg(*totals).unpivot(
        "checked_rows", list(map(quoted, rules)), "rule_name", "violations"
    )
    return counts_df.select("rule_name", "checked_rows", "violations")


def _value_counts(df: DataFrame, column_name: str) -> DataFrame:
    values_df = df.select(column(column_name).alias("value")).filter(
        col("value").isNotNull()
    )
    return values_df.groupBy("value").agg(count("*").alias("rows"))

"""Optimizer barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def prevent_filter_pushdown(expr: Column) -> Column:
    """Wrap ``expr`` so that downstream filters do not re-evaluate it.

    Spark pushes filters below plain projections, and even aggregates, by inlining the expression once per
    reference. It cannot push them below a generator, so this uses one that emits exactly one row.
    """
    return explode(array(expr))

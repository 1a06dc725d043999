"""Helpers for composing column expressions without re-evaluating expensive subexpressions."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def nested_literal(value: object, data_type: str) -> Column:
    """Build a single literal from nested Python lists and dicts, avoiding one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def record(**fields: ColumnOrName) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*(as_column(value).alias(name) for name, value in fields.items()))


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it repeatedly."""
    return F.transform(F.array(value), body)[0]


def with_columns_no_pushdown(df: DataFrame, **columns: ColumnOrName) -> DataFrame:
    """Add columns like ``withColumns``, but prevent downstream filters from recomputing them.

    Predicate pushdown inlines a projected expression into the filter, which would parse each string two or
    three times. Wrapping the expressions in a generator prevents this. Filters on other columns and column
    pruning are still pushed down to the scan.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, F.inline(F.array(record(**columns))))

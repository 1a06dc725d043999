"""Batch evaluation of saved searches by address, area and value range against the roll."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.parsing import MAX_QUANTITY, finite, leading_integer, number
from lotwise.functions.text import or_blank
from lotwise.operators.areas import parse_area_polygons
from lotwise.operators.grouping import lookup, top_k
from lotwise.operators.roll import get_latest_accounts, with_coordinates
from lotwise.operators.spatial import extent_columns, locate_points
from lotwise.operators.text_joins import join_containing
from lotwise.sources.storage import broadcast_if_small, materialize

# Number of results listed per search, and the map padding as a fraction of the results' bounding box.
PAGE_LENGTH = 100
MAP_PADDING = 0.15

_ANYWHERE = "anywhere"
# Maximum length of an address blocking key. All other blocking keys are longer, so key types never collide.
_TEXT_CLUE_LENGTH = 3
_NO_CLUE = "anything"
# Fine buckets (steps) per coarse bucket (band). A band spans a doubling in value, so a step is about 2% wide.
_STEPS_PER_BAND = 32


def find_matching_accounts(
    filters: DataFrame, roll: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Return one row per filter and account that satisfies all of the filter's non-null conditions.

    Filters and accounts are joined on scope and blocking key. A filter's scope is its area, or "anywhere" if it
    has none. Its blocking keys are the prefix of its search text, or else the buckets covering its value range.
    An account emits its own keys for every scope it falls in, so it is compared only with candidate filters,
    and with each of them once.
    """
    accounts = materialize(
        with_coordinates(
            get_latest_accounts(roll, "location", "market_value", "shape")
        ).select(
            "property_id",
            "location",
            F.lower(or_blank("location")).alias("text"),
            number("market_value").alias("market_value"),
            leading_integer("market_value").alias("whole_value"),
            "lng",
            "lat",
        )
    )
    scope = F.coalesce(F.col("boundary_id").cast("string"), F.lit(_ANYWHERE)).alias(
        "scope"
    )
    searched_areas = boundaries.join(
        filters.select("boundary_id").distinct(), "boundary_id", "left_semi"
    )
    accounts_in_areas = locate_points(
        accounts, parse_area_polygons(searched_areas.select(scope, "geojson"))
    )
    scoped_accounts = accounts.withColumn("scope", F.lit(_ANYWHERE)).unionByName(
        accounts_in_areas
    )

    value = F.col("market_value")
    low = F.col("low")
    high = F.col("high")
    conditions = filters.select(
        "filter_id",
        scope,
        F.lower(or_blank("address_text")).alias("needle"),
        finite("min_value").alias("low"),
        finite("max_value").alias("high"),
    )
    in_range = (low.isNull() | (value >= low)) & (high.isNull() | (value <= high))
    join_keys = ["scope", "clue"]
    keyed_filters = conditions.withColumn(
        "clue", F.explode(_filter_blocking_keys(F.col("needle"), low, high))
    )
    keyed_accounts = scoped_accounts.withColumn(
        "clue", F.explode(_account_blocking_keys(F.col("text"), value))
    )
    candidates = lookup(
        keyed_accounts,
        broadcast_if_small(keyed_filters.select(join_keys).distinct()),
        join_keys,
        "left_semi",
    )
    matches = join_containing(candidates, keyed_filters, join_keys).filter(in_range)
    return matches.select(
        "filter_id",
        "property_id",
        "location",
        "market_value",
        "whole_value",
        "lng",
        "lat",
    )


def _account_blocking_keys(text: Column, value: Column) -> Column:
    """Return an account's blocking keys: distinct address n-grams, the catch-all key and both value buckets."""
    ngrams = (
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"))
        for length in (1, _TEXT_CLUE_LENGTH)
    )
    bucket = _fine_bucket(value)
    other_keys = F.array(
        F.lit(_NO_CLUE),
        _value_blocking_key("step", bucket),
        _value_blocking_key("band", _coarse_bucket(bucket)),
    )
    return F.concat(F.array_union(*ngrams), other_keys)


def _filter_blocking_keys(search_text: Column, low: Column, high: Column) -> Column:
    """Return a filter's blocking keys, of which every matching account has exactly one.

    A value range is covered by coarse buckets in its interior and fine buckets at both ends.
    """
    first = _fine_bucket(F.coalesce(low, F.lit(-MAX_QUANTITY)))
    last = _fine_bucket(F.coalesce(high, F.lit(MAX_QUANTITY)))
    lower_buckets = F.sequence(
        first, F.least(last, (_coarse_bucket(first) + 1) * _STEPS_PER_BAND - 1)
    )
    upper_buckets = F.sequence(
        F.greatest(first, _coarse_bucket(last) * _STEPS_PER_BAND), last
    )
    interior_buckets = F.array_except(
        F.sequence(_coarse_bucket(first), _coarse_bucket(last)),
        F.array(_coarse_bucket(first), _coarse_bucket(last)),
    )
    fine_keys = F.transform(
        F.array_union(lower_buckets, upper_buckets),
        lambda bucket: _value_blocking_key("step", bucket),
    )
    coarse_keys = F.transform(
        interior_buckets, lambda bucket: _value_blocking_key("band", bucket)
    )

    prefix_length = F.when(
        F.length(search_text) >= _TEXT_CLUE_LENGTH, _TEXT_CLUE_LENGTH
    ).otherwise(1)
    return (
        F.when(search_text != "", F.array(F.left(search_text, prefix_length)))
        .when(low.isNull() & high.isNull(), F.lit([_NO_CLUE]))
        .when(first <= last, F.concat(fine_keys, coarse_keys))
    )


def _fine_bucket(value: Column) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing in ``value``."""
    return F.floor(F.signum(value) * F.log2(1 + F.abs(value)) * _STEPS_PER_BAND)


def _coarse_bucket(fine_bucket: Column) -> Column:
    return F.floor(fine_bucket / _STEPS_PER_BAND)


def _value_blocking_key(kind: str, place: Column) -> Column:
    return F.concat(F.lit(f"{kind} "), place.cast("string"))


def get_first_page(matches: DataFrame, length: int = PAGE_LENGTH) -> DataFrame:
    """Return the first ``length`` matches for each filter, ordered by account number."""
    results = matches.select("filter_id", "property_id", "location", "market_value")
    return top_k(results, ["filter_id"], ["property_id"], length).select(
        "filter_id", "seq", *results.columns[1:]
    )


def selection_stats(
    filters: DataFrame, matches: DataFrame, padding: float = MAP_PADDING
) -> DataFrame:
    """Compute each filter's match count, mean whole-dollar value and map extent. Null values count as zero."""
    stats = matches.groupBy("filter_id").agg(
        F.count("*").alias("property_count"),
        F.floor(F.avg(F.coalesce("whole_value", F.lit(0))) + 0.5).alias("avg_value"),
        *extent_columns(padding),
    )
    return (
        filters.select("filter_id")
        .join(stats, "filter_id", "left")
        .fillna(0, ["property_count", "avg_value"])
    )

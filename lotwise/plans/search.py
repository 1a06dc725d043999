"""Batch search jobs for user-entered addresses, stored geocoder responses and saved filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import addresses, selections
from lotwise.sources.tables import read_table, read_tables

__all__ = [
    "address_keys",
    "match_addresses",
    "suggest_addresses",
    "rank_geocode_candidates",
    "flatten_address_matches",
    "owner_address_lookup",
    "filter_properties",
    "selection_stats",
]

# Search log identifiers for the assessor and owner apps. Each app uses a different geocoder.
ASSESSOR_APP = "reviewer"
OWNER_APP = "owner"


def address_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the join keys (house number and street name) from each searched address."""
    searches = (
        read_table(spark, data_dir, "address_searches")
        .select("search_id", "address_text")
        .distinct()
    )
    return addresses.with_address_key(searches, "address_text").drop("address_text")


def match_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each searched address to a roll record, preferring the same ZIP code and keeping unmatched searches."""
    return addresses.match_addresses(
        *read_tables(spark, data_dir, "address_searches", "property_roll")
    )


def suggest_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to eight roll addresses within an edit distance of two from each searched address."""
    return addresses.suggest_addresses(
        *read_tables(spark, data_dir, "address_searches", "property_roll")
    )


def rank_geocode_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each assessor search to its valid geocoder candidates and match the first three to the roll."""
    roll = read_table(spark, data_dir, "property_roll")
    return addresses.rank_candidates(_searches(spark, data_dir, ASSESSOR_APP), roll)


def flatten_address_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the geocoder responses for owner searches into address suggestions with coordinates."""
    return addresses.flatten_matches(_searches(spark, data_dir, OWNER_APP))


def owner_address_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join each owner search's geocoded point to a parcel and look up that account's values."""
    tables = read_tables(spark, data_dir, "parcels", "value_estimates", "assessments")
    return addresses.resolve_owner_lookups(
        _searches(spark, data_dir, OWNER_APP), *tables
    )


def filter_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each saved filter (address, area and value range) and return its first 100 matching accounts."""
    tables = read_tables(
        spark, data_dir, "saved_filters", "property_roll", "boundaries"
    )
    return selections.get_first_page(selections.find_matching_accounts(*tables))


def selection_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean value and map extent of the accounts matching each saved filter."""
    filters, roll, boundaries = read_tables(
        spark, data_dir, "saved_filters", "property_roll", "boundaries"
    )
    return selections.selection_stats(
        filters, selections.find_matching_accounts(filters, roll, boundaries)
    )


def _searches(spark: SparkSession, data_dir: str, app: str) -> DataFrame:
    return read_table(spark, data_dir, "address_searches").filter(F.col("app") == app)

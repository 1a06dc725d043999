"""Audit jobs that report input data quality issues and records dropped before reaching the model or the map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotwise.operators import audits
from lotwise.operators.outline_checks import audit_geometry
from lotwise.operators.overlaps import find_overlapping_parcels
from lotwise.sources.tables import read_table, read_tables, spread

__all__ = [
    "raw_file_audit",
    "roll_column_profile",
    "standardize_property_ids",
    "map_coverage_audit",
    "export_audit",
    "parcel_geometry_audit",
    "parcel_overlaps",
    "training_exclusions",
]


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each raw file for readability, malformed records, header drift and duplicate delivery before loading."""
    return audits.audit_files(read_table(spark, data_dir, "raw_files"))


def roll_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column of the roll to find values that downstream casts would silently convert to null."""
    return audits.profile_columns(
        spread(read_table(spark, data_dir, "property_roll"), "objectid")
    )


def standardize_property_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the raw account numbers in the roll, assessments and parcels to a standard nine-digit format."""
    return audits.audit_account_ids(
        *read_tables(spark, data_dir, "property_roll", "assessments", "parcels")
    )


def map_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each account appears on the map, which join drops it if not, and its feature count."""
    tables = read_tables(
        spark, data_dir, "property_roll", "value_estimates", "parcels", "assessments"
    )
    return audits.audit_map_coverage(*tables)


def export_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the rows read, written and skipped by each export, and count the accounts it covers."""
    return audits.export_audit(
        *read_tables(spark, data_dir, "assessments", "value_estimates", "parcels")
    )


def parcel_geometry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each parcel's geometry and compare its computed area with the reported area."""
    return audit_geometry(read_table(spark, data_dir, "parcels"))


def parcel_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping parcels, which hide each other on the map and make taps ambiguous."""
    return find_overlapping_parcels(read_table(spark, data_dir, "parcels"))


def training_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count roll records by ZIP code and reason for exclusion from model training."""
    return audits.training_exclusions(read_table(spark, data_dir, "property_roll"))

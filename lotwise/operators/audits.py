"""Data quality audits that report invalid inputs and the rows dropped by each export or filter."""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.columns import nested_literal, record, with_columns_no_pushdown
from lotwise.functions.parsing import instant, number
from lotwise.functions.text import (
    is_non_empty,
    or_null,
    standard_account,
    trim_whitespace,
)
from lotwise.operators.assessments import history_year, typed, filter_positive_values
from lotwise.operators.grouping import lookup
from lotwise.operators.ingest import with_polygons
from lotwise.operators.roll import SALE_RULES, SaleRules
from lotwise.sources.csv_files import is_sound, split_csv
from lotwise.sources.geojson import collection_features
from lotwise.sources.schemas import CSV_COLUMNS
from lotwise.sources.storage import broadcast_if_small, materialize


def audit_files(raw_files: DataFrame) -> DataFrame:
    """Report each raw file's parse status, malformed record count, schema drift and the file it duplicates, if any.

    File contents are compared by SHA-256, so only digests are shuffled.
    """
    dataset, body = F.col("dataset"), F.col("body")
    scanned = with_columns_no_pushdown(
        raw_files.select("file_id", "dataset", "body"),
        digest=F.sha2(or_null(body), 256),
        features=F.when(dataset == "parcels", F.array_size(collection_features(body))),
        body=F.when(dataset.isin(*CSV_COLUMNS), or_null(body)),
    )
    is_csv = F.col("records").isNotNull()
    header = F.when(is_csv, F.coalesce("header", F.array()))
    expected_cols = F.try_element_at(
        nested_literal(CSV_COLUMNS, "map<string,array<string>>"), dataset
    )
    status = (
        F.when(F.isnull("digest"), "empty")
        .when(is_csv | F.isnotnull("features"), "ok")
        .otherwise("unreadable")
    )
    malformed_records = F.filter(
        "records", lambda record: ~is_sound(record, F.col("header"))
    )
    file_stats = materialize(
        split_csv(scanned).select(
            "file_id",
            "dataset",
            "digest",
            status.alias("status"),
            F.coalesce(F.array_size("records"), "features", F.lit(0))
            .cast("bigint")
            .alias("record_count"),
            F.coalesce(F.array_size(malformed_records), F.lit(0))
            .cast("bigint")
            .alias("unsound_count"),
            F.array_size(F.array_except(expected_cols, header))
            .cast("bigint")
            .alias("missing_columns"),
            F.array_size(F.array_except(header, expected_cols))
            .cast("bigint")
            .alias("unknown_columns"),
        )
    )
    digest_counts = file_stats.groupBy("dataset", "digest").agg(
        F.min("file_id").alias("original"), F.count("*").alias("copies")
    )
    joined = lookup(
        file_stats,
        digest_counts.filter(F.col("copies") > 1).drop("copies"),
        ["dataset", "digest"],
    )
    duplicate_of = F.when(F.col("original") < F.col("file_id"), F.col("original"))
    return joined.withColumn("duplicate_of", duplicate_of).drop("digest", "original")


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each string column: null, blank, numeric, date and distinct counts, max length and numeric range.

    Values are grouped and counted first, so each distinct string is parsed only once per column.
    """
    value = F.col("value")
    numeric_value = F.col("amount")
    unpivoted = df.select(F.posexplode(F.array(*df.columns)).alias("place", "value"))
    value_counts = with_columns_no_pushdown(
        unpivoted.groupBy("place", "value").count(), amount=number(value)
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")))

    counts = {
        "null_count": count_rows_where(value.isNull()),
        "blank_count": count_rows_where(trim_whitespace(value) == ""),
        "number_count": count_rows_where(numeric_value.isNotNull()),
        "date_count": count_rows_where(instant(value).isNotNull()),
        "distinct_count": F.count(value),
    }
    profiles = value_counts.groupBy("place").agg(
        *(count.alias(name) for name, count in counts.items()),
        F.max(F.length(value)).cast("bigint").alias("max_length"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
    )
    column_names = pa.table(
        {"place": range(len(df.columns)), "column_name": df.columns}
    )
    all_columns = df.sparkSession.createDataFrame(column_names)
    return (
        all_columns.join(profiles, "place", "left")
        .drop("place")
        .fillna(0, list(counts))
    )


def audit_account_ids(
    roll: DataFrame, assessments: DataFrame, parcels: DataFrame
) -> DataFrame:
    """List each table's raw account IDs with their normalized form and whether it exists in the roll."""

    def count_raw_ids(df: DataFrame, table: str, id_col: str) -> DataFrame:
        id_counts = (
            df.filter(is_non_empty(id_col))
            .groupBy(F.col(id_col).alias("raw_id"))
            .count()
        )
        return id_counts.select(
            F.lit(table).alias("source_table"),
            "raw_id",
            standard_account("raw_id").alias("property_id"),
            F.col("count").alias("row_count"),
        )

    roll_ids = count_raw_ids(roll, "property_roll", "parcel_number")
    all_ids = roll_ids.union(
        count_raw_ids(assessments, "assessments", "property_id")
    ).union(count_raw_ids(parcels, "parcels", "brt_id"))
    roll_lookup = broadcast_if_small(
        roll_ids.select("property_id").distinct().withColumn("on_roll", F.lit(True))
    )
    return lookup(all_ids, roll_lookup, ["property_id"]).fillna(False, ["on_roll"])


def audit_map_coverage(
    roll: DataFrame, predictions: DataFrame, parcels: DataFrame, assessments: DataFrame
) -> DataFrame:
    """For each account in any table, report row counts, the first join that drops it and its map feature count."""
    account_counts = _count_flags_by_account(
        roll.select(
            F.col("parcel_number").alias("property_id"), F.lit(True).alias("roll_rows")
        ),
        *_map_input_flags(predictions, parcels),
        assessments.select("property_id", F.lit(True).alias("assessment_rows")),
    )
    status = (
        F.when(F.col("estimate_rows") == 0, "no_estimate")
        .when(F.col("parcel_rows") == 0, "no_parcel")
        .when(F.col("assessment_rows") == 0, "no_assessment")
        .when(F.col("outline_rows") == 0, "no_outline")
        .otherwise("mapped")
    )
    return account_counts.withColumns(
        {"status": status, "feature_count": _map_join_row_count("outline_rows")}
    ).drop("outline_rows")


def export_audit(
    assessments: DataFrame, predictions: DataFrame, parcels: DataFrame
) -> DataFrame:
    """Count the rows read, written and skipped by each export, and the accounts it covers.

    The map export's join cardinality is computed by multiplying per-account row counts, without running the join.
    """
    year_counts = materialize(
        filter_positive_values(assessments).groupBy("tax_year").count()
    )
    is_latest_year = F.col("tax_year") == year_counts.select(F.max("tax_year")).scalar()
    has_positive_value = F.col("assessed_value") > 0
    assessment_flags = typed(assessments).select(
        "property_id",
        F.lit(True).alias("assessment_rows"),
        (
            has_positive_value & (F.isnotnull("tax_year") | history_year().isNotNull())
        ).alias("history_rows"),
        (has_positive_value & is_latest_year).alias("chart_rows"),
    )
    account_counts = _count_flags_by_account(
        *_map_input_flags(predictions, parcels), assessment_flags
    )

    def build_summary(
        name: str, rows_read: Column, rows_written: Column, rows_per_account: Column
    ) -> Column:
        rows_read = F.zeroifnull(rows_read)
        rows_written = F.zeroifnull(rows_written)
        return record(
            export_name=F.lit(name),
            rows_read=rows_read,
            rows_written=rows_written,
            rows_skipped=rows_read - rows_written,
            property_count=F.count_if(rows_per_account > 0),
        )

    positive_value_count = year_counts.select(F.sum("count")).scalar()
    latest_year_count = year_counts.select(F.max_by("count", "tax_year")).scalar()
    feature_count = _map_join_row_count("outline_rows")
    summaries = F.array(
        build_summary(
            "property_history",
            positive_value_count,
            F.sum("history_rows"),
            F.col("history_rows"),
        ),
        build_summary(
            "tax_year_chart",
            positive_value_count,
            latest_year_count,
            F.col("chart_rows"),
        ),
        build_summary(
            "property_tile_info",
            F.sum(_map_join_row_count("parcel_rows")),
            F.sum(feature_count),
            feature_count,
        ),
    )
    return account_counts.agg(summaries.alias("lines")).select(F.inline("lines"))


def training_exclusions(roll: DataFrame, rules: SaleRules = SALE_RULES) -> DataFrame:
    """Count records per ZIP code by the first training filter they fail, or as ``used`` if they pass all filters."""
    price = F.col("price")
    filters = {
        "category": rules.is_residential(),
        "area": number("total_livable_area") > rules.min_area,
        "no_price": price.isNotNull(),
        "low_price": price > rules.min_price,
        "high_price": price < rules.max_price,
        "old_sale": rules.is_recent(),
    }
    reason = F.coalesce(
        *(
            F.when(~condition.eqNullSafe(True), name)
            for name, condition in filters.items()
        ),
        F.lit("used"),
    )
    roll_with_price = roll.withColumn("price", number("sale_price"))
    counts = roll_with_price.groupBy("zip_code", reason.alias("reason")).agg(
        F.count("*").alias("row_count")
    )
    return counts.withColumn(
        "zip_share",
        F.col("row_count") / F.sum("row_count").over(Window.partitionBy("zip_code")),
    )


def _map_input_flags(predictions: DataFrame, parcels: DataFrame) -> list[DataFrame]:
    parcel_flags = F.lit(True).alias("parcel_rows"), F.isnotnull("outline").alias(
        "outline_rows"
    )
    return [
        predictions.select("property_id", F.lit(True).alias("estimate_rows")),
        with_polygons(parcels).select(
            F.col("brt_id").alias("property_id"), *parcel_flags
        ),
    ]


def _count_flags_by_account(*tables: DataFrame) -> DataFrame:
    """Count true flags per account across tables, using a union and one aggregation instead of chained joins."""
    flags = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
    counts = (
        F.count_if(name).alias(name) for name in flags.columns if name != "property_id"
    )
    return flags.filter(is_non_empty("property_id")).groupBy("property_id").agg(*counts)


def _map_join_row_count(parcel_count_col: str) -> Column:
    return F.when(
        F.col("assessment_rows") > 0, F.col("estimate_rows") * F.col(parcel_count_col)
    ).otherwise(0)

"""Publish all web app assets as a single release."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators.assessments import paginate_history, select_history_observations
from lotwise.operators.distributions import (
    latest_year_bins,
    prediction_bins,
    tax_year_bins,
)
from lotwise.operators.ingest import with_polygons
from lotwise.operators.tiling import TILE, valued_parcels
from lotwise.plans.publishing import (
    HISTORY_FOLDER,
    PREDICTION_CHART,
    TAX_YEAR_CHART,
    Chart,
    history_file_name,
    write_histories,
)
from lotwise.plans.tile_publishing import TILE_FOLDER, tile_file_name, write_pyramid
from lotwise.plans.valuation import read_predictions
from lotwise.sources.assets import CONTENT_HEADERS, AssetFolder
from lotwise.sources.releases import Release
from lotwise.sources.storage import materialize
from lotwise.sources.tables import read_tables, spread
from lotwise.sources.warehouse import Warehouse

__all__ = ["publish_release"]

RELEASE_SERIES = "releases"


def publish_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    predictions_from: str | None = None,
) -> DataFrame:
    """Publish both charts, the histories and the tiles as one release under ``public/releases``.

    The release is visible to readers only once complete and contains no files from earlier runs. Return its
    stored manifest: each asset's content type, encoding, path within the release, and size.
    """
    release = Release(Warehouse(spark, output_dir), RELEASE_SERIES)
    assessments, parcels = read_tables(spark, data_dir, "assessments", "parcels")
    predictions = read_predictions(spark, data_dir, predictions_from)
    # Writing the histories is mostly I/O-bound, so build the other assets concurrently.
    with ThreadPoolExecutor(max_workers=1) as pool:
        run_in_context = inheritable_thread_target(spark)(copy_context().run)
        histories_future = pool.submit(
            run_in_context,
            _write_histories,
            spread(assessments, "property_id", "market_value"),
            release.folder,
        )
        year_bins = latest_year_bins(materialize(tax_year_bins(assessments)))
        manifest_parts = [
            _write_chart("tax_year", TAX_YEAR_CHART, year_bins, release.folder),
            _write_chart(
                "prediction",
                PREDICTION_CHART,
                prediction_bins(predictions),
                release.folder,
            ),
            materialize(
                _write_tiles(
                    valued_parcels(predictions, with_polygons(parcels), assessments),
                    release.folder,
                )
            ),
            histories_future.result(),
        ]
    return release.complete(reduce(DataFrame.union, manifest_parts))


def _write_chart(
    item: str, chart: Chart, bins: DataFrame, folder: AssetFolder
) -> DataFrame:
    chart.write(bins, folder)
    with folder.open(chart.name) as chart_file:
        size_df = bins.sparkSession.range(1, numPartitions=1).withColumn(
            "byte_size", F.lit(chart_file.size())
        )
    return _to_manifest_rows(size_df, "chart", F.lit(item), F.lit(chart.name), ".json")


def _write_histories(assessments: DataFrame, folder: AssetFolder) -> DataFrame:
    pages = materialize(
        paginate_history(materialize(select_history_observations(assessments)))
    )
    files = materialize(write_histories(pages, folder.child(HISTORY_FOLDER)))
    accounts = pages.filter(F.col("skipped") == 0).select(
        "property_id", history_file_name()
    )
    path = F.concat(F.lit(f"{HISTORY_FOLDER}/"), "name")
    return _to_manifest_rows(
        accounts.join(files.hint("merge"), "name"),
        "history",
        F.col("property_id"),
        path,
        ".json",
    )


def _write_tiles(features: DataFrame, folder: AssetFolder) -> DataFrame:
    path = F.concat(F.lit(f"{TILE_FOLDER}/"), tile_file_name())
    return _to_manifest_rows(
        write_pyramid(features, folder.child(TILE_FOLDER)),
        "tile",
        F.concat_ws("/", *TILE),
        path,
        ".pbf",
    )


def _to_manifest_rows(
    files: DataFrame, asset_type: str, item: Column, path: Column, suffix: str
) -> DataFrame:
    headers = CONTENT_HEADERS[suffix]
    return files.select(
        F.lit(asset_type).alias("asset"),
        item.alias("item"),
        F.lit(headers["Content-Type"]).alias("content_type"),
        F.lit(headers.get("Content-Encoding")).cast("string").alias("content_encoding"),
        path.alias("path"),
        F.col("byte_size").cast("bigint"),
    )

"""Assign the map's colour classes and fit their breaks to the predicted values."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.parsing import finite

# Class breaks in dollars, class colours from lowest to highest, and the colour for missing data.
VALUE_BREAKS = (50_000, 100_000, 200_000, 350_000, 600_000)
CLASS_COLORS = ("#ffffb2", "#fecc5c", "#fd8d3c", "#f03b20", "#bd0026", "#67001f")
NO_DATA_COLOR = "#aaaaaa"

# Initial number of histogram cells per unit of log value, and the number of subdivisions per unresolved cell.
HISTOGRAM_CELLS = 512
# A break may still move to a nearby cell. Also refining sparse cells within this radius is cheap and saves scans.
NEARBY_CELLS = 4


def classify(
    predictions: DataFrame,
    breaks: Sequence[float] = VALUE_BREAKS,
    colors: Sequence[str] = CLASS_COLORS,
) -> DataFrame:
    """Add ``value_class`` and ``color`` from the floored ``predicted_value``. Class 0 means missing or invalid."""
    if len(colors) != len(breaks) + 1:
        raise ValueError("there must be one colour more than there are breaks")
    dollars = F.floor(finite("predicted_value"))
    class_index = sum((dollars >= threshold).cast("int") for threshold in breaks)
    classified = predictions.withColumn(
        "value_class", F.when(dollars > 0, class_index + 1).otherwise(0)
    )
    return classified.withColumn(
        "color", F.lit([NO_DATA_COLOR, *colors])[F.col("value_class")]
    )


def fit_breaks(
    predictions: DataFrame,
    initial_breaks: Sequence[float] = VALUE_BREAKS,
    iterations: int = 20,
    cells: int = HISTOGRAM_CELLS,
) -> DataFrame:
    """Fit value classes with ``iterations`` rounds of k-means on the logarithms of predictions of at least $1.

    Each iteration moves every break to the geometric mean of the two adjacent classes' geometric means.
    To avoid a table scan per iteration, k-means runs on a histogram with the count, log sum, minimum and
    maximum of each cell. The result is exact unless a break falls within a cell's value range. Such cells
    are subdivided in further scans until none remain, which usually takes only a few scans. The histogram
    size depends on ``cells`` and ``iterations``, not on the row count.
    """
    values = predictions.select(finite("predicted_value").alias("value")).filter(
        F.col("value") >= 1
    )
    histogram = _build_histogram(values, _initial_cell(F.col("value"), cells))
    while True:
        breaks, counts, unresolved = _run_kmeans(histogram, initial_breaks, iterations)
        if not unresolved.any():
            break
        histogram = _refine_histogram(values, histogram, unresolved, cells)

    bounds = pa.array([None, *breaks, None], pa.float64())
    classes = {
        "value_class": pa.array(range(1, len(counts) + 1), pa.int32()),
        "lower_bound": bounds[:-1],
        "upper_bound": bounds[1:],
        "property_count": counts.astype(np.int64),
    }
    return predictions.sparkSession.createDataFrame(pa.table(classes))


def _initial_cell(value: Column, cells: int) -> Column:
    return F.floor(F.log(value) * cells)


def _build_histogram(values: DataFrame, *cell_keys: Column) -> np.ndarray:
    """Return one ``(min, max, count, log sum)`` row per cell, in ascending order."""
    summary = F.array(
        F.min("value"), F.max("value"), F.count("*"), F.sum(F.log("value"))
    ).alias("summary")
    return np.array(
        sorted(
            row["summary"] for row in values.groupBy(*cell_keys).agg(summary).collect()
        )
    ).reshape(-1, 4)


def _run_kmeans(
    histogram: np.ndarray, initial_breaks: Sequence[float], iterations: int
) -> tuple[np.ndarray, ...]:
    """Return the final breaks, their class sizes, and a mask of the cells split by a break in any iteration."""
    cell_min = histogram[:, 0]
    cell_max = histogram[:, 1]
    totals = histogram[:, 2:]
    breaks = next_breaks = np.array(initial_breaks, dtype=float)
    unresolved = np.zeros(len(histogram), dtype=bool)
    for _ in range(iterations + 1):
        breaks = next_breaks
        edges = np.r_[0, breaks, np.inf][:, None]
        is_split = (cell_min < edges) & (edges <= cell_max)
        unresolved |= is_split.any(axis=0)
        # Assume that values in a split cell are uniformly distributed until the cell is refined.
        fraction_below = np.divide(
            edges - cell_min,
            cell_max - cell_min,
            out=(cell_max < edges).astype(float),
            where=is_split,
        )
        sizes, log_sums = (np.diff(fraction_below, axis=0) @ totals).T
        centroids = np.divide(
            log_sums, sizes, out=np.zeros(len(sizes)), where=sizes > 0
        )
        next_breaks = np.where(
            (sizes[:-1] > 0) & (sizes[1:] > 0),
            np.exp((centroids[:-1] + centroids[1:]) / 2),
            breaks,
        )
    return breaks, sizes, unresolved


def _refine_histogram(
    values: DataFrame, histogram: np.ndarray, unresolved: np.ndarray, cells: int
) -> np.ndarray:
    """Subdivide each unresolved cell and its sparse neighbours into ``cells`` smaller cells."""
    is_nearby = (
        np.convolve(unresolved, np.ones(2 * NEARBY_CELLS + 1))[
            NEARBY_CELLS:-NEARBY_CELLS
        ]
        > 0
    )
    refine_mask = unresolved | (is_nearby & (histogram[:, 2] <= cells // NEARBY_CELLS))
    low = F.col("low")
    high = F.col("high")
    value = F.col("value")
    cell_ranges = pa.table(
        {"low": histogram[refine_mask, 0], "high": histogram[refine_mask, 1]}
    )
    is_in_range = (
        _initial_cell(value, cells) == _initial_cell(low, cells)
    ) & value.between(low, high)
    matched_values = values.join(
        values.sparkSession.createDataFrame(cell_ranges), is_in_range
    )
    refined = _build_histogram(
        matched_values, low, F.floor(F.try_divide(value - low, high - low) * cells)
    )
    merged = np.concatenate([histogram[~refine_mask], refined])
    return merged[np.argsort(merged[:, 0])]

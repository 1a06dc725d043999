"""Feature engineering for the price model. Training and scoring both start from ``home_features``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.columns import ColumnOrName
from lotwise.functions.parsing import finite
from lotwise.functions.text import or_blank
from lotwise.operators.grouping import lookup, with_exclusive_prefix_sum
from lotwise.operators.roll import SALE_RULES, SaleRules, select_homes
from lotwise.sources.schemas import CENSUS_MEASURES
from lotwise.sources.storage import materialize

LABEL = "sale_price"
HOLDOUT_PERCENT = 20


@dataclass(frozen=True)
class Features:
    """A model's numeric and categorical input columns. Each distinct categorical value, including null, is a level."""

    quantities: tuple[str, ...]
    categories: tuple[str, ...]

    def without(self, *names: str) -> Features:
        """Return a copy without the named features."""
        return Features(
            tuple(name for name in self.quantities if name not in names),
            tuple(name for name in self.categories if name not in names),
        )

    def with_quantities(self, *names: str) -> Features:
        """Return a copy with additional numeric features."""
        return Features((*self.quantities, *names), self.categories)


# Bathroom and garage space counts are treated as categorical to allow nonlinear effects.
PRICE_FEATURES = Features(
    ("log_livable_area", *CENSUS_MEASURES),
    (
        "number_of_bathrooms",
        "interior_condition",
        "quality_grade",
        "garage_spaces",
        "central_air",
        "zip_code",
    ),
)


def join_census(df: DataFrame, census: DataFrame) -> DataFrame:
    """Left join census measures on ZIP code, compared as a string. Unmatched rows get null measures."""
    measures = (finite(name).alias(name) for name in CENSUS_MEASURES)
    return lookup(
        df, census.select(F.col("zip_code").cast("string"), *measures), ["zip_code"]
    )


def home_features(
    roll: DataFrame, census: DataFrame, *columns: str, rules: SaleRules = SALE_RULES
) -> DataFrame:
    """Return each home's ``columns``, ``property_id``, ten features and ``sale_price`` (null without a valid sale)."""
    homes = select_homes(
        roll, *columns, "parcel_number", *PRICE_FEATURES.categories, rules=rules
    ).select(
        *columns,
        F.col("parcel_number").alias("property_id"),
        LABEL,
        F.log("livable_area").alias("log_livable_area"),
        *PRICE_FEATURES.categories,
    )
    return join_census(homes, census)


def filter_sold_homes(homes: DataFrame) -> DataFrame:
    """Return the homes that have a sale price to use as a training label."""
    return homes.filter(F.col(LABEL).isNotNull())


def is_held_out(
    property_id: ColumnOrName = "property_id", percent: int = HOLDOUT_PERCENT
) -> Column:
    """Return whether an account is in the holdout set. Hashing only the ID keeps the split stable as data arrives."""
    return (
        F.conv(F.substring(F.md5(or_blank(property_id)), 1, 8), 16, 10).cast("bigint")
        % 100
        < percent
    )


def encode_features(
    train_df: DataFrame, df: DataFrame, features: Features = PRICE_FEATURES
) -> DataFrame:
    """Impute and encode ``df`` using the means and category levels of ``train_df``.

    Missing numeric values are imputed with the training mean, or 0 if there is none. Each categorical column
    is replaced by ``<name>_index``, its value's index among the sorted training levels. Levels not seen in
    training get a null index and are counted in ``unseen_count``.
    """
    means = train_df.select(
        F.struct(*(F.avg(name).alias(name) for name in features.quantities))
    ).scalar()
    encoded = df.withColumns(
        {
            name: F.coalesce(name, means[name], F.lit(0.0))
            for name in features.quantities
        }
    )

    levels = train_df.select(
        F.posexplode(F.array(*features.categories)).alias("category", "level")
    ).distinct()
    levels = materialize(
        with_exclusive_prefix_sum(levels, ["category"], ["level"], F.lit(1))
    )
    for position, name in enumerate(features.categories):
        level_indexes = levels.filter(F.col("category") == position).select(
            F.col("level").alias(name),
            F.col("before").cast("int").alias(f"{name}_index"),
        )
        encoded = lookup(encoded, level_indexes, [name], null_safe=True).drop(name)
    unseen_count = sum(
        F.isnull(f"{name}_index").cast("int") for name in features.categories
    )
    return encoded.withColumn("unseen_count", unseen_count)

"""Property roll transformations: accounts, homes, sales and the datasets derived from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.columns import record, with_columns_no_pushdown
from lotwise.functions.geometry import EMPTY_POINT_PATTERN, point_from_wkt
from lotwise.functions.parsing import leading_integer, number
from lotwise.functions.projection import EPSG_2272, StatePlane
from lotwise.functions.text import (
    dollars,
    first_non_empty,
    is_non_empty,
    or_blank,
    or_null,
    title_case,
    trim_whitespace,
)
from lotwise.operators.graph import find_roots
from lotwise.operators.grouping import top_row_per_group, lookup, salted_lookup, top_k
from lotwise.sources.storage import broadcast_if_small, materialize

# Approximate number of accounts per window partition when ranking a stratum for sampling.
SAMPLE_SLICE_SIZE = 10_000


@dataclass(frozen=True)
class SaleRules:
    """Filter criteria for residential records and their recent, market-price sales.

    All numeric limits are exclusive. The year is compared as a string, so a ``sale_date`` of ``N/A`` passes.
    """

    home_categories: tuple[str, ...] = ("1", "2", "3")
    min_area: float = 100
    min_price: float = 5_000
    max_price: float = 2_000_000
    first_year: str = "2010"

    def is_residential(self) -> Column:
        """Return whether a record has a residential category code."""
        return F.col("category_code").isin(*self.home_categories)

    def is_recent(self) -> Column:
        """Return whether a record's last sale is recent enough to use for training."""
        return F.substring("sale_date", 1, len(self.first_year)) >= self.first_year

    def is_market_price(self, price: Column) -> Column:
        """Return whether a price is neither nominal nor an outlier."""
        return (price > self.min_price) & (price < self.max_price)


SALE_RULES = SaleRules()


def get_latest_accounts(roll: DataFrame, *columns: str) -> DataFrame:
    """Return ``property_id`` and ``columns`` from each account's latest record (highest ``objectid``)."""
    required_columns = dict.fromkeys(["objectid", *columns])
    accounts = roll.filter(is_non_empty("parcel_number")).select(
        F.col("parcel_number").alias("property_id"), *required_columns
    )
    return top_row_per_group(accounts, ["property_id"], ["objectid"]).select(
        "property_id", *columns
    )


def select_homes(
    roll: DataFrame, *columns: str, rules: SaleRules = SALE_RULES
) -> DataFrame:
    """Select ``columns`` from residential records, plus numeric ``livable_area`` and ``sale_price``.

    ``sale_price`` is null unless the home's last sale satisfies ``rules``.
    """
    price = F.col("sale_price")
    required_columns = dict.fromkeys(
        [*columns, "total_livable_area", "sale_price", "sale_date"]
    )
    typed = with_columns_no_pushdown(
        roll.filter(rules.is_residential()).select(*required_columns),
        livable_area=number("total_livable_area"),
        sale_price=F.when(rules.is_recent(), number(price)),
    )
    return typed.filter(F.col("livable_area") > rules.min_area).select(
        *columns,
        "livable_area",
        F.when(rules.is_market_price(price), price).alias("sale_price"),
    )


def sales(roll: DataFrame, *columns: str, rules: SaleRules = SALE_RULES) -> DataFrame:
    """Return the homes whose last sale satisfies ``rules``. Records are not deduplicated."""
    return select_homes(roll, *columns, rules=rules).filter(
        F.col("sale_price").isNotNull()
    )


def extract_points(df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Replace the WKT ``shape`` with ``x`` and ``y``, which are null if it is blank or ``POINT EMPTY``.

    Any other value that is not a valid point also yields null, or fails the job if ``strict`` is set.
    """
    shape = F.col("shape")
    point = point_from_wkt(shape)
    if strict:
        parse_error = F.raise_error(F.concat(F.lit("not a point: "), shape))
        point = F.coalesce(
            point, F.when(~shape.rlike(EMPTY_POINT_PATTERN), parse_error)
        )
    return (
        with_columns_no_pushdown(df, shape=point)
        .withColumns({"x": shape["x"], "y": shape["y"]})
        .drop("shape")
    )


def with_coordinates(
    df: DataFrame, zone: StatePlane = EPSG_2272, *, strict: bool = False
) -> DataFrame:
    """Replace ``shape`` with ``x`` and ``y`` in State Plane feet, and ``lng`` and ``lat`` in degrees."""
    lng, lat = zone.to_degrees(F.col("x"), F.col("y"))
    projected = extract_points(df, strict=strict).withColumns({"lng": lng, "lat": lat})
    return with_columns_no_pushdown(projected, lng="lng", lat="lat")


def build_listing(roll: DataFrame) -> DataFrame:
    """Format every record for the public listing: account, address, value, ZIP and short building type."""
    description = F.col("building_code_description")
    short_type = trim_whitespace(F.regexp_extract(description, r"\A[^(/]*", 0))
    return roll.select(
        first_non_empty("parcel_number", default="N/A").alias("account"),
        title_case(or_blank("location")).alias("address"),
        dollars(leading_integer("market_value")).alias("value_text"),
        or_blank("zip_code").alias("zip_code"),
        F.when(is_non_empty(description), short_type)
        .otherwise("Unknown")
        .alias("building_type"),
    )


def lookup_property_details(requests: DataFrame, roll: DataFrame) -> DataFrame:
    """Join requests to account details on ``parcel_number``, dropping requests for unknown accounts."""
    formatters = {
        "location": or_blank,
        "market_value": leading_integer,
        "zip_code": or_blank,
        "owner_1": or_blank,
        "owner_2": or_blank,
        "sale_price": leading_integer,
        "sale_date": or_null,
        "year_built": or_null,
        "building_code_description": or_blank,
    }
    details = get_latest_accounts(roll, *formatters).select(
        F.col("property_id").alias("parcel_number"),
        *(formatter(name).alias(name) for name, formatter in formatters.items()),
    )
    return salted_lookup(requests, details, ["parcel_number"], "inner")


def zip_peers(roll: DataFrame, k: int = 5) -> DataFrame:
    """For each account, return the ``k`` highest-valued other accounts in its ZIP code.

    Only a ZIP's top ``k + 1`` accounts can be peers, so each account is joined to a single array of those.
    """
    accounts = materialize(
        get_latest_accounts(roll, "zip_code", "location", "market_value").filter(
            is_non_empty("zip_code")
        )
    )
    with_value = with_columns_no_pushdown(
        accounts, value=leading_integer("market_value")
    ).filter(F.col("value") > 0)
    peer_struct = record(
        place="seq", peer_id="property_id", peer_location="location", peer_value="value"
    )
    top_accounts = top_k(
        with_value, ["zip_code"], [F.desc("value"), "property_id"], k + 1
    )
    top_by_zip = top_accounts.groupBy("zip_code").agg(
        F.sort_array(F.collect_list(peer_struct)).alias("leaders")
    )

    peers = F.slice(
        F.filter("leaders", lambda peer: peer["peer_id"] != F.col("property_id")), 1, k
    )
    return (
        lookup(accounts, broadcast_if_small(top_by_zip), ["zip_code"])
        .select("property_id", "zip_code", F.posexplode(peers).alias("place", "peer"))
        .select(
            "property_id",
            (F.col("place") + 1).cast("bigint").alias("seq"),
            "zip_code",
            "peer.*",
        )
        .drop("place")
    )


def resolve_lineage(roll: DataFrame) -> DataFrame:
    """For each account, return the root account it was split from, its depth, and the size of its lineage tree.

    An account's parent is the other account referenced by its ``cross_reference``. Accounts that are in a
    cycle, or lead into one, are flagged as ``looped`` and have no root.
    """
    accounts = materialize(
        get_latest_accounts(roll, "cross_reference").toDF("node", "parent")
    )
    with_parent = accounts.filter(
        is_non_empty("parent") & (F.col("parent") != F.col("node"))
    )
    edges = lookup(
        with_parent,
        accounts.select(F.col("node").alias("parent")),
        ["parent"],
        "left_semi",
    )
    descendants = find_roots(materialize(edges))
    descendant_counts = descendants.groupBy(F.col("root").alias("root_id")).agg(
        F.count("*").alias("descendants")
    )

    is_root = F.col("looped").isNull()
    lineage = accounts.join(
        descendants.withColumn("looped", F.col("root").isNull()), "node", "left"
    ).select(
        F.col("node").alias("property_id"),
        F.when(is_root, F.col("node")).otherwise(F.col("root")).alias("root_id"),
        F.when(is_root, 0).otherwise(F.col("depth")).alias("depth"),
        F.coalesce("looped", F.lit(False)).alias("looped"),
    )
    family_size = F.when(~F.col("looped"), F.coalesce("descendants", F.lit(0)) + 1)
    return lookup(lineage, descendant_counts, ["root_id"]).select(
        "property_id", "root_id", "depth", family_size.alias("family_size"), "looped"
    )


def stratified_sample(
    roll: DataFrame,
    one_in: int = 50,
    seed: int = 0,
    slice_size: int = SAMPLE_SLICE_SIZE,
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of the ``n`` accounts in each ZIP and category, with sampling weights.

    The accounts with the lowest seeded hash of their ID are selected. Hashes are uniformly distributed, so
    equal-width hash ranges split a stratum into evenly sized slices. Only slices that contribute to the
    sample are shuffled and ranked.
    """
    stratum = ["zip_code", "category_code"]
    hashed = materialize(
        get_latest_accounts(roll, *stratum).select(
            *(or_blank(name).alias(name) for name in stratum),
            "property_id",
            (F.xxhash64(F.lit(seed), "property_id") / 2.0**64 + 0.5).alias("lot"),
        )
    )
    size = F.col("stratum_size")
    quota = F.ceil(F.col("stratum_size") / one_in)
    stratum_sizes = broadcast_if_small(
        hashed.groupBy(*stratum).agg(F.count("*").alias("stratum_size"))
    )
    sliced = lookup(hashed, stratum_sizes, stratum).withColumn(
        "slice", F.floor(F.col("lot") * F.ceil(size / slice_size))
    )

    offset = F.sum("count").over(Window.partitionBy(*stratum).orderBy("slice")) - F.col(
        "count"
    )
    slices = (
        sliced.groupBy(*stratum, "stratum_size", "slice")
        .count()
        .withColumn("before", offset)
    )
    sampled_slices = broadcast_if_small(
        slices.filter(F.col("before") < quota).select(*stratum, "slice", "before")
    )

    rank = F.row_number().over(
        Window.partitionBy(*stratum, "slice").orderBy("lot", "property_id")
    )
    ranked = lookup(sliced, sampled_slices, [*stratum, "slice"], "inner").withColumn(
        "seq", F.col("before") + rank
    )
    return ranked.filter(F.col("seq") <= quota).select(
        *stratum, "seq", "property_id", "stratum_size", (size / quota).alias("weight")
    )

"""Batch matching of user-entered addresses and stored geocoder responses against the property roll."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.columns import (
    ColumnOrName,
    let,
    record,
    with_columns_no_pushdown,
)
from lotwise.functions.parsing import parse_json_object, leading_integer
from lotwise.functions.text import (
    first_non_empty,
    is_non_empty,
    or_blank,
    or_null,
    tokens,
)
from lotwise.operators.assessments import get_latest_values
from lotwise.operators.gaps import get_max_predictions
from lotwise.operators.grouping import lookup, top_k
from lotwise.operators.spatial import join_first_containing_parcel
from lotwise.operators.text_joins import join_containing, join_similar
from lotwise.sources.storage import materialize

# Directional tokens, which are not part of the street name.
STREET_DIRECTIONALS = ("N", "S", "E", "W", "NE", "NW", "SE", "SW")
# Limits on roll records considered per address and suggestions returned per search.
MAX_ROLL_MATCHES = 5
MAX_SUGGESTIONS = 8

ADDRESS_KEY = ["house_number", "street_name"]
_POSITION_SCHEMA = "struct<x:double,y:double>"
_CANDIDATE_SCHEMA = f"address string, score double, location {_POSITION_SCHEMA}, attributes struct<StAddr:string,Postal:string>"
_ADDRESS_MATCH_SCHEMA = f"matchedAddress string, coordinates {_POSITION_SCHEMA}, addressComponents struct<zip:string>"


def with_address_key(df: DataFrame, address: ColumnOrName) -> DataFrame:
    """Add the ``house_number`` and upper-case ``street_name`` of an address; either may be ``''``.

    If the street has multiple tokens, the last is always treated as a suffix and dropped. For example,
    ``12 n Elm St`` gives ``ELM``, but ``12 N Elm`` gives ``N``.
    """

    def normalize_street_name(words: Column) -> Column:
        name_tokens = F.filter(
            words, lambda word: ~F.upper(word).isin(*STREET_DIRECTIONALS)
        )
        return F.upper(
            F.coalesce(
                or_null(F.array_join(name_tokens, " ")), F.array_join(words, " ")
            )
        )

    def build_key(words: Column) -> Column:
        has_house_number = or_blank(F.get(words, 0)).rlike(r"\A[0-9]")
        street_offset = has_house_number.cast("int")
        street_tokens = F.slice(
            words,
            street_offset + 1,
            F.greatest(F.size(words) - street_offset - 1, F.lit(1)),
        )
        house_number = F.when(has_house_number, F.get(words, 0)).otherwise("")
        return record(
            house_number=house_number,
            street_name=let(street_tokens, normalize_street_name),
        )

    return df.select("*", F.inline(F.transform(F.array(tokens(address)), build_key)))


def with_roll_match(
    requests: DataFrame, address: ColumnOrName, roll: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``hit``, a struct with ``columns`` from the matching roll record, or null if there is no match.

    A record matches if it has the same house number and its ``location`` contains the street name. Among the
    first ``MAX_ROLL_MATCHES`` by account number, prefer the first in the request's ``zip_code`` and fall back
    to the first overall. Addresses are deduplicated so that each is resolved only once.
    """
    fields = list(
        dict.fromkeys(["objectid", "parcel_number", "location", "zip_code", *columns])
    )
    keyed = materialize(with_address_key(requests, address))
    address_keys = (
        keyed.filter(is_non_empty("house_number") & is_non_empty("street_name"))
        .select(*ADDRESS_KEY)
        .distinct()
    )
    records = roll.select("house_number", *fields, F.col("location").alias("text"))
    matches = join_containing(
        records,
        address_keys.withColumn("needle", F.col("street_name")),
        ["house_number"],
    )

    order_by = [F.asc_nulls_last("parcel_number"), "objectid"]
    top_matches = top_k(
        matches.select(*ADDRESS_KEY, *fields).distinct(),
        ADDRESS_KEY,
        order_by,
        MAX_ROLL_MATCHES,
    )
    matches_by_key = top_matches.groupBy(*ADDRESS_KEY).agg(
        F.sort_array(F.collect_list(F.struct("seq", *fields))).alias("hits")
    )
    zip_matches = F.filter(
        "hits",
        lambda hit: is_non_empty("zip_code") & (hit["zip_code"] == F.col("zip_code")),
    )
    return lookup(keyed, matches_by_key, ADDRESS_KEY).select(
        *requests.columns,
        F.coalesce(F.get(zip_matches, 0), F.get("hits", 0)).alias("hit"),
    )


def match_addresses(searches: DataFrame, roll: DataFrame) -> DataFrame:
    """Match each search to a roll record. Unmatched searches keep their input address and ZIP code."""
    distinct_searches = searches.select(
        "search_id", "address_text", "zip_code"
    ).distinct()
    return with_roll_match(
        distinct_searches, "address_text", roll, ["owner_1", "market_value"]
    ).select(
        "search_id",
        "hit.objectid",
        or_blank("hit.parcel_number").alias("parcel_number"),
        or_blank("hit.owner_1").alias("owner_1"),
        first_non_empty("hit.location", "address_text").alias("location"),
        first_non_empty("hit.zip_code", "zip_code").alias("zip_code"),
        leading_integer("hit.market_value").alias("market_value"),
    )


def rank_candidates(
    searches: DataFrame,
    roll: DataFrame,
    min_score: float = 50,
    k: int = MAX_SUGGESTIONS,
    max_enriched: int = 3,
) -> DataFrame:
    """Filter the first ``k`` candidates in each ``response`` to those that meet ``min_score`` and have a location.

    Order is preserved. The first ``max_enriched`` per search are enriched with the roll's account number and value.
    """
    raw_candidates = parse_json_object("response", "struct<candidates:array<string>>")[
        "candidates"
    ]
    valid_candidates = F.filter(
        _parse_first_k(raw_candidates, k, _CANDIDATE_SCHEMA),
        lambda candidate: (candidate["score"] >= min_score)
        & candidate["location"].isNotNull(),
    )
    address = F.col("item.address")
    candidates = _explode_with_seq(searches, valid_candidates).select(
        "search_id",
        "seq",
        first_non_empty(
            "item.attributes.StAddr", F.substring_index(address, ",", 1), address
        ).alias("street"),
        or_blank("item.attributes.Postal").alias("zip_code"),
        F.col("item.location.x").alias("lng"),
        F.col("item.location.y").alias("lat"),
    )
    lookup_address = F.when(F.col("seq") <= max_enriched, F.col("street"))
    return with_roll_match(candidates, lookup_address, roll, ["market_value"]).select(
        *candidates.columns,
        or_blank("hit.parcel_number").alias("parcel_number"),
        leading_integer("hit.market_value").alias("market_value"),
    )


def flatten_matches(searches: DataFrame, k: int = MAX_SUGGESTIONS) -> DataFrame:
    """Explode the first ``k`` address matches in each ``response`` in order, dropping those without coordinates."""
    address = F.col("item.matchedAddress")
    return _explode_with_seq(searches, _matches_with_coordinates(k)).select(
        "search_id",
        "seq",
        address.alias("matched_address"),
        F.coalesce(or_null(F.substring_index(address, ",", 1)), address).alias(
            "street"
        ),
        or_blank("item.addressComponents.zip").alias("zip_code"),
        F.col("item.coordinates.x").alias("lng"),
        F.col("item.coordinates.y").alias("lat"),
    )


def resolve_owner_lookups(
    searches: DataFrame,
    parcels: DataFrame,
    predictions: DataFrame,
    assessments: DataFrame,
) -> DataFrame:
    """Find the parcel containing each search's top address match and add its predicted and market values."""
    top_matches = with_columns_no_pushdown(
        _distinct_responses(searches),
        position=F.get(_matches_with_coordinates(1), 0)["coordinates"],
    )
    points = materialize(
        top_matches.select(
            "search_id",
            F.col("position.x").alias("lng"),
            F.col("position.y").alias("lat"),
        )
    )
    status = (
        F.when(F.isnull("lng"), "no_match")
        .when(F.isnull("objectid"), "no_parcel")
        .otherwise("found")
    )
    parcel_matches = join_first_containing_parcel(points, parcels).select(
        "search_id", status.alias("status"), or_null("brt_id").alias("property_id")
    )
    valuations = get_max_predictions(predictions).join(
        get_latest_values(assessments), "property_id", "full"
    )
    return lookup(parcel_matches, valuations, ["property_id"])


def suggest_addresses(
    searches: DataFrame, roll: DataFrame, max_edits: int = 2, k: int = MAX_SUGGESTIONS
) -> DataFrame:
    """Return each search's ``k`` closest roll addresses with the same first token, within ``max_edits`` edits."""

    def split_address(
        df: DataFrame, address_col: str, tail_col: str, *passthrough_cols: str
    ) -> DataFrame:
        normalized = with_columns_no_pushdown(
            df, normal=F.upper(F.array_join(tokens(address_col), " "))
        ).filter(F.col("normal") != "")
        head = F.substring_index("normal", " ", 1)
        return normalized.select(
            *passthrough_cols,
            head.alias("head"),
            F.substr("normal", F.length(head) + 1).alias(tail_col),
        )

    distinct_searches = searches.select("search_id", "address_text").distinct()
    queries = materialize(
        split_address(distinct_searches, "address_text", "typed", "search_id")
    )
    addresses = materialize(
        split_address(roll, "location", "text", "parcel_number")
        .groupBy("head", "text")
        .agg(F.count_distinct(or_null("parcel_number")).alias("account_count"))
    )
    top_matches = top_k(
        join_similar(addresses, queries, ["head"], max_edits),
        ["head", "typed"],
        ["distance", "text"],
        k,
    )
    suggestion = F.struct(
        "seq", F.concat("head", "text").alias("location"), "distance", "account_count"
    )
    suggestions_by_query = top_matches.groupBy("head", "typed").agg(
        F.collect_list(suggestion).alias("suggestions")
    )
    return lookup(queries, suggestions_by_query, ["head", "typed"]).select(
        "search_id", F.inline("suggestions")
    )


def _distinct_responses(searches: DataFrame) -> DataFrame:
    return searches.select("search_id", "response").distinct()


def _parse_first_k(json_strings: Column, k: int, schema: str) -> Column:
    """Parse the first ``k`` JSON strings individually so that a malformed one does not affect the rest."""
    return F.transform(
        F.slice(json_strings, 1, k), lambda text: F.from_json(text, schema)
    )


def _matches_with_coordinates(k: int) -> Column:
    raw_matches = parse_json_object(
        "response", "struct<result:struct<addressMatches:array<string>>>"
    )["result"]["addressMatches"]
    return F.filter(
        _parse_first_k(raw_matches, k, _ADDRESS_MATCH_SCHEMA),
        lambda match: match["coordinates"]["x"].isNotNull()
        & match["coordinates"]["y"].isNotNull(),
    )


def _explode_with_seq(searches: DataFrame, items: Column) -> DataFrame:
    exploded = _distinct_responses(searches).select(
        "search_id", F.posexplode(items).alias("place", "item")
    )
    return exploded.withColumn("seq", (F.col("place") + 1).cast("bigint"))

"""Upsample and downsample each source's documents to reach target mixture proportions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.documents import ROW_KEY, WORD_PATTERN, row_key_columns, sanitized_text
from lotwise.operators.grouping import HotKeys, with_exclusive_prefix_sum
from lotwise.sources.storage import broadcast_if_small, materialize

Weights = Mapping[str | None, float] | Sequence[float]

_PLAN_COLUMNS = ("size", "source_size", "target", "rate", "copies")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    size: Column | None = None,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    draws: int = 32,
) -> DataFrame:
    """Add each row's ``size`` and ``copies``, and its source's ``source_size``, ``target`` and sampling ``rate``.

    ``size`` is a document's token count and defaults to its word count. The token budget, ``budget_share`` times
    the total size, is allocated to sources by ``weights``. This is either a mapping, where missing sources have
    weight 0, or a sequence assigned round-robin to the sources in code point order, nulls last. Each target is
    capped at ``max_repeats`` times the source size, and the excess is redistributed to other sources by weight.

    Each document gets ``floor(rate)`` copies, plus one if its seeded hash is below the rate's fractional part.
    A single draw can be far off target for a small source, so each source uses the best of ``draws`` seeds.
    With ``draws=1``, documents are sampled independently. Results are deterministic for any partitioning.

    A null source is treated as its own source, and null text has size 0. A source of size 0 has rate 0.
    Duplicate rows are all counted and get the same number of copies.
    """
    size = (
        F.regexp_count(sanitized_text(), F.lit(WORD_PATTERN)) if size is None else size
    )
    # Encode the source as a non-null join key that sorts in code point order, nulls last.
    source_key = F.coalesce(
        F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("~")
    ).alias("source")
    base_columns = [
        *row_key_columns(),
        source_key,
        F.coalesce(size.cast("bigint"), F.lit(0)).alias("size"),
    ]

    sizes = materialize(docs.select(*base_columns))
    sources = materialize(
        sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("count")
        )
    )
    hot_sources = HotKeys(sources.select("source", "count"))
    rates = broadcast_if_small(
        _compute_sampling_rates(
            _with_source_weights(sources, weights), budget_share, max_repeats
        )
    )
    source_plans = _select_best_seeds(
        hot_sources.lookup(sizes, rates), range(seed * draws, (seed + 1) * draws)
    )

    rows = docs.select(
        *base_columns, F.struct("*").dropFields(*_PLAN_COLUMNS).alias("_row")
    )
    planned = hot_sources.lookup(
        rows, broadcast_if_small(source_plans), spread_by=ROW_KEY
    )
    return planned.withColumn("copies", _sample_copy_count(F.col("seed"))).select(
        "_row.*", *_PLAN_COLUMNS
    )


def mix_sources(
    docs: DataFrame, weights: Weights, *, size: Column | None = None, **options: float
) -> DataFrame:
    """Return each document unchanged, repeated as many times as ``plan_mix`` specifies for these arguments."""
    size_columns = [] if size is None else [size.alias("own_size")]
    rows = docs.select(
        "doc_id", "text", "source", *size_columns, F.struct("*").alias("document")
    )
    plan = plan_mix(
        rows, weights, size=F.col("own_size") if size_columns else None, **options
    )
    return plan.select(
        "document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    ).select("document.*")


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(weight_values) < 0:
        raise ValueError("weights must be given, and none may be negative")
    if isinstance(weights, Mapping):
        keys = ("~" if name is None else f"+{name}" for name in weights)
        weight_map = F.create_map(
            *map(F.lit, chain.from_iterable(zip(keys, map(float, weight_values))))
        )
        return sources.withColumn(
            "weight",
            F.coalesce(F.try_element_at(weight_map, F.col("source")), F.lit(0.0)),
        )
    indexed = with_exclusive_prefix_sum(sources, [], ["source"], F.lit(1))
    index = (F.col("before") % len(weight_values)).cast("int")
    return materialize(
        indexed.withColumn(
            "weight", F.get(F.lit([float(weight) for weight in weight_values]), index)
        )
    )


def _compute_sampling_rates(
    sources: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Compute rates by water-filling: raise the size per unit weight until uncapped sources use up the budget."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_repeats)
    scale = 0.0
    while True:
        is_below_cap = weight * scale < cap
        remaining_budget = F.sum(size) * budget_share - F.sum(
            F.when(is_below_cap, 0.0).otherwise(cap)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(is_below_cap, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            break
        scale = next_scale
    target = F.least(weight * scale, cap)
    rate = F.coalesce(F.try_divide(target, size), F.lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _select_best_seeds(docs_with_rates: DataFrame, seeds: range) -> DataFrame:
    """Return one row per source with the ``seed`` whose sampled size is closest to the target."""

    def evaluate_seed(seed_value: int) -> Column:
        seed = F.lit(seed_value).cast("bigint")
        return F.struct(
            F.abs(
                F.sum(F.col("size") * _sample_copy_count(seed)) - F.col("target")
            ).alias("miss"),
            seed.alias("seed"),
        )

    best = F.array_min(F.array(*map(evaluate_seed, seeds)))
    return docs_with_rates.groupBy("source", "source_size", "target", "rate").agg(
        best["seed"].alias("seed")
    )


def _sample_copy_count(seed: Column) -> Column:
    base_copies = F.floor("rate")
    uniform = F.shiftrightunsigned(F.xxhash64(seed, *ROW_KEY), 11) / float(2**53)
    return (base_copies + (uniform < F.col("rate") - base_copies).cast("int")).cast(
        "int"
    )

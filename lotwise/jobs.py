"""Registry of all jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from lotwise.plans import (
    audits,
    charts,
    deliveries,
    geography,
    history,
    ingest,
    maps,
    market,
    named_transforms,
    refresh,
    release,
    review,
    search,
    valuation,
)
from lotwise.streaming import assessments as assessment_streams
from lotwise.streaming import deliveries as delivery_streams

JOB_MODULES = (
    ingest,
    deliveries,
    named_transforms,
    history,
    valuation,
    charts,
    maps,
    refresh,
    release,
    review,
    search,
    geography,
    market,
    audits,
    assessment_streams,
    delivery_streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}

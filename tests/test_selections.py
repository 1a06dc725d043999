"""Check that saved searches match brute-force results without a full cross join."""

import random

from lotwise.operators import selections
from lotwise.operators.selections import find_matching_accounts
from tests.support import assert_same_rows, table

LIMITS = [
    None,
    -9e14,
    -1000.0,
    -1.0,
    -0.001,
    0.0,
    0.001,
    1.0,
    3.0,
    1023.0,
    1023.5,
    1024.0,
    1040.0,
    250_000.0,
    9e14,
]


def run_filters(spark, filters: list[tuple], accounts: list[tuple]):
    searches = [
        {
            "filter_id": filter_id,
            "address_text": text,
            "boundary_id": None,
            "min_value": low,
            "max_value": high,
        }
        for filter_id, (text, low, high) in enumerate(filters)
    ]
    roll = [
        {
            "parcel_number": str(account_id),
            "location": location,
            "market_value": str(value),
        }
        for account_id, (location, value) in enumerate(accounts)
    ]
    tables = {"saved_filters": searches, "property_roll": roll, "boundaries": []}
    matches = find_matching_accounts(
        *(table(spark, name, rows) for name, rows in tables.items())
    )
    return matches.select("filter_id", "property_id")


def brute_force_matches(filters: list[tuple], accounts: list[tuple]) -> list[tuple]:
    return [
        (filter_id, str(account_id))
        for filter_id, (text, low, high) in enumerate(filters)
        for account_id, (location, value) in enumerate(accounts)
        if (text or "").lower() in (location or "").lower()
        and (low is None or (value is not None and value >= low))
        and (high is None or (value is not None and value <= high))
    ]


def test_text_and_range_filters_match_brute_force(spark):
    rng = random.Random(3)

    def random_text(max_length: int) -> str:
        return "".join(rng.choices("aAb %\né🙂", k=rng.randrange(max_length + 1)))

    accounts = [(random_text(30), value) for value in LIMITS * 3] + [
        (None, None),
        ("step 0", 5.0),
        ("anything", 0.0),
    ]
    filters = [(None, low, high) for low in LIMITS for high in LIMITS] + [
        ("any", None, None),
        ("step 0", None, None),
    ]
    filters += [(random_text(4), rng.choice(LIMITS[:6]), None) for _ in range(150)]
    assert_same_rows(
        run_filters(spark, filters, accounts), brute_force_matches(filters, accounts)
    )


def test_search_without_boundary_limits_candidate_pairs(spark, monkeypatch):
    accounts = [(f"{number} Elm St", 1000.0 * number) for number in range(100, 600)]
    filters = [
        (None, 1000.0 * number, 1000.0 * number + 5000)
        for number in range(100, 600, 10)
    ]
    filters += [(f"{number} elm", None, None) for number in range(100, 600, 10)] + [
        (None, 590_000.0, None)
    ]
    original_join = selections.join_containing
    pair_counts = []

    def spy_join(texts, substrings, blocking_keys):
        pair_counts.append(texts.join(substrings, blocking_keys).count())
        return original_join(texts, substrings, blocking_keys)

    monkeypatch.setattr(selections, "join_containing", spy_join)
    expected = brute_force_matches(filters, accounts)
    assert_same_rows(run_filters(spark, filters, accounts), expected)
    assert len(expected) <= sum(pair_counts) < 3 * len(expected)

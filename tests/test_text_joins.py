import random
import re

import pytest

from lotwise.operators import text_joins
from lotwise.operators.addresses import match_addresses, with_address_key
from lotwise.operators.text_joins import join_containing, join_similar
from tests.support import assert_same_rows, executed_plan, make_df, collect_rows, table

LETTERS = "AB É𝔸%"


def random_text(rng: random.Random, max_length: int) -> str:
    return "".join(rng.choices(LETTERS, k=rng.randrange(max_length + 1)))


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("direct_limit", [0, 30, 1000])
def test_substring_join_finds_every_pair_once(spark, direct_limit):
    rng = random.Random(10)
    texts = [(rng.choice("1112"), random_text(rng, 12)) for _ in range(200)] + [
        ("1", "x" * 3000 + "AB"),
        ("1", None),
    ]
    substrings = [(rng.choice("11123"), random_text(rng, 5)) for _ in range(90)] + [
        ("1", "x" * 2000),
        ("1", None),
    ]

    pairs = join_containing(
        make_df(spark, "block string, text string", texts),
        make_df(spark, "block string, needle string", substrings),
        ["block"],
        direct_limit,
    )
    expected = [
        (text_block, text, substring)
        for text_block, text in texts[:-1]
        for substring_block, substring in substrings[:-1]
        if text_block == substring_block and substring in text
    ]
    assert_same_rows(pairs, expected)


@pytest.mark.parametrize(("max_edits", "direct_limit"), [(2, 0), (2, 1000), (1, 0)])
def test_edit_distance_join_finds_every_pair_once(spark, max_edits, direct_limit):
    rng = random.Random(11)

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *LETTERS[:2]])
                + text[pos + rng.randrange(2) :]
            )
        return text

    texts = sorted(
        {
            (rng.choice("1112"), random_text(rng, rng.choice([4, 9, 24])))
            for _ in range(150)
        }
    )
    queries = [(block, add_typos(text)) for block, text in texts * 3]

    pairs = join_similar(
        make_df(spark, "block string, text string", texts),
        make_df(spark, "block string, typed string", queries),
        ["block"],
        max_edits,
        direct_limit,
    )
    scored_pairs = {
        (a, text, query, edit_distance(query, text))
        for a, query in queries
        for b, text in texts
        if a == b
    }
    assert_same_rows(pairs, [pair for pair in scored_pairs if pair[-1] <= max_edits])


def test_large_join_key_sets_are_generated_in_parallel_without_aggregation(
    spark, monkeypatch
):
    monkeypatch.setattr(text_joins, "MAX_BROADCAST_ROWS", 100)
    monkeypatch.setattr(text_joins, "KEYS_PER_TASK", 300)
    text = " NORTH WILDCAT AVE"
    edits = [("xy", 0), ("", 2), ("x", 2), ("xyz", 0)]
    queries = {
        text[:pos] + inserted + text[pos + num_deleted :]
        for pos in range(len(text) + 1)
        for inserted, num_deleted in edits
    }

    texts = make_df(spark, "block string, text string", [("1", text)])
    pairs = join_similar(
        texts,
        make_df(
            spark, "block string, typed string", [("1", query) for query in queries]
        ),
        ["block"],
        2,
    )
    scored_pairs = [("1", text, query, edit_distance(query, text)) for query in queries]
    assert_same_rows(pairs, [pair for pair in scored_pairs if pair[-1] <= 2])
    assert (
        int(
            re.search(r"typed#\d+, (\d+)\), REPARTITION_BY_NUM", executed_plan(pairs))[
                1
            ]
        )
        > 12
    )
    assert not re.search(r"Aggregate\(keys?=\[[^]]*_key", executed_plan(pairs))


def test_address_keys(spark):
    expected = [
        ("12 n Broad St", "12", "BROAD"),
        (" 12b\tOld  sw Mill\nRd ", "12b", "OLD MILL"),
        ("100 N Broad", "100", "N"),
        ("100 n e St", "100", "N E"),
        ("100 Straße", "100", "STRASSE"),
        ("Market", "", "MARKET"),
        ("100", "100", ""),
        (" ", "", ""),
        (None, "", ""),
    ]
    assert (
        collect_rows(with_address_key(make_df(spark, "text string", expected), "text"))
        == expected
    )


def test_zip_code_preference_applies_only_to_first_five_candidates(spark):
    roll = [
        dict(
            objectid=str(key),
            parcel_number=str(key),
            house_number="1",
            location="1 ELM ST",
            zip_code=f"z{key}",
        )
        for key in [1, 1, 1, 2, 3, 4, 5, 6]
    ]
    searches = [
        {"address_text": "1 elm st", "zip_code": zip_code}
        for zip_code in ("z5", "z6", None)
    ]
    matches = match_addresses(
        table(spark, "address_searches", searches), table(spark, "property_roll", roll)
    )
    assert_same_rows(
        matches.select("search_id", "parcel_number"), [(1, "5"), (2, "1"), (3, "1")]
    )

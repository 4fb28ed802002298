"""Tests for fuzzy joins and match-key suggestions against a brute-force pairwise comparison."""

from collections import Counter
from decimal import Decimal
from random import Random

import pyarrow as pa
import pytest

from nightmart.campaigns.queries import match_key_suggestions
from nightmart.operators import near_matches as matching
from tests.support import assert_same_rows, collect_sorted_rows, run_sql


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def texts(spark, column: str, values: set[str]):
    return spark.createDataFrame(
        pa.table({"scope": ["s"] * len(values), column: sorted(values)})
    )


@pytest.mark.parametrize("max_distance", [1, 3])
def test_fuzzy_join_finds_all_matches_across_string_lengths(
    spark, monkeypatch, max_distance
):
    rng = Random(max_distance)

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "😀"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    targets = {
        "".join(rng.choices("abé😀", k=length))
        for length in [*range(36), 63, 64, 65] * 2
    }
    targets |= {add_typos(target) for target in sorted(targets)}
    probes = {add_typos(target) for target in sorted(targets)}
    scored_pairs = (
        ("s", probe, target, edit_distance(probe, target))
        for probe in probes
        for target in targets
        if abs(len(probe) - len(target)) <= max_distance
    )

    monkeypatch.setattr(matching, "TILE_TARGETS", 4)
    matches_df = matching.fuzzy_join(
        texts(spark, "probe", probes), texts(spark, "target", targets), max_distance
    )
    assert_same_rows(
        matches_df, [pair for pair in scored_pairs if pair[-1] <= max_distance]
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_suggestions_match_brute_force(spark, folders, tables):
    input_dir = folders[tables]
    sessions, spend = Counter(), Counter()
    web_sql = "SELECT client_id, campaign, sessions FROM web_analytics WHERE campaign IS NOT NULL"
    for client_id, campaign, count in collect_sorted_rows(run_sql(web_sql, input_dir)):
        sessions[client_id, campaign.lower()] += count or 0
    ads_sql = "SELECT client_id, matched_ga4_campaign AS key, spend FROM ad_platform WHERE key <> ''"
    for client_id, key, amount in collect_sorted_rows(run_sql(ads_sql, input_dir)):
        spend[client_id, key.lower()] += Decimal(repr(amount or 0))

    expected = []
    for client_id, key in spend.keys() - sessions.keys():
        candidates = [
            (edit_distance(key, campaign), -count, campaign)
            for (campaign_client_id, campaign), count in sessions.items()
            if campaign_client_id == client_id
        ]
        matches = [candidate for candidate in candidates if candidate[0] <= 3]
        distance, _, best_match = min(matches, default=(None, None, None))
        expected.append(
            (
                client_id,
                key,
                best_match,
                distance,
                len(matches),
                float(spend[client_id, key]),
            )
        )
    assert_same_rows(match_key_suggestions(spark, str(input_dir)), expected)

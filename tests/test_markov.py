"""Test Markov attribution against a reference that re-solves the chain without each channel."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from nightmart.catalog import load_sql
from nightmart.operators.ordering import MAX_GROUP_ROWS_SETTING
from nightmart.web import markov, queries
from nightmart.web.chains import MAX_CHANNELS_PER_TASK
from nightmart.web.events import flatten
from tests.support import (
    assert_same_rows,
    make_input_df,
    collect_sorted_rows,
    run_sql,
    session_settings,
)

START, WON, LOST = range(3)


def compute_conversion_probability(
    journeys: list[list], removed_channel: str | None = None
) -> float:
    transitions = Counter(
        pair for journey in journeys for pair in pairwise([START, *journey])
    )
    states = list({state for state, _ in transitions if state != removed_channel})
    outgoing_counts = {
        state: sum(n for (origin, _), n in transitions.items() if origin == state)
        for state in states
    }
    transition_matrix = np.array(
        [[transitions[a, b] / outgoing_counts[a] for b in states] for a in states]
    )
    conversion_probs = np.array(
        [transitions[state, WON] / outgoing_counts[state] for state in states]
    )
    return np.linalg.solve(np.eye(len(states)) - transition_matrix, conversion_probs)[
        states.index(START)
    ]


def compute_expected_attribution(client: str, journeys: list[list]) -> list[tuple]:
    channels = {channel for journey in journeys for channel in journey[:-1]}
    buyer_count = sum(journey[-1] == WON for journey in journeys)
    if not buyer_count:
        return [(client, channel, 0.0, None, None) for channel in channels]
    baseline_prob = compute_conversion_probability(journeys)
    removal_effects = {
        channel: 1 - compute_conversion_probability(journeys, channel) / baseline_prob
        for channel in channels
    }
    return [
        (
            client,
            channel,
            baseline_prob,
            effect,
            buyer_count * effect / sum(removal_effects.values()),
        )
        for channel, effect in removal_effects.items()
    ]


@pytest.mark.parametrize(
    ("tables", "max_group_rows"), [("sample", 10**6), ("awkward", 2)]
)
def test_removal_effects(spark, folders, tables, max_group_rows):
    events = run_sql(load_sql("journey_events"), folders[tables])
    paths = defaultdict(list)
    for client, visitor, _, is_purchase, channel in collect_sorted_rows(events):
        paths[client, visitor].append(WON if is_purchase else channel)
    journeys = defaultdict(list)
    for (client, _), path in paths.items():
        if path[0] != WON:
            journeys[client].append(
                path[: path.index(WON) + 1] if WON in path else [*path, LOST]
            )

    with session_settings(spark, {MAX_GROUP_ROWS_SETTING: max_group_rows}):
        result_df = queries.markov_attribution(spark, str(folders[tables]))
    assert_same_rows(
        result_df,
        [
            row
            for item in journeys.items()
            for row in compute_expected_attribution(*item)
        ],
    )


def make_events_df(spark, journeys: list[list]):
    start_time = datetime(2021, 1, 1, tzinfo=timezone.utc)
    events = [
        {
            "user_pseudo_id": str(visitor),
            "event_timestamp": start_time + timedelta(hours=hour),
            "event_name": "purchase" if state == WON else "session_start",
            "event_params": [{"key": "medium", "value": {"string_value": str(state)}}],
        }
        for visitor, journey in enumerate(journeys)
        for hour, state in enumerate(journey)
        if state != LOST
    ]
    return flatten(make_input_df(spark, "web_events", *events))


@pytest.mark.parametrize("task_channels", [500, 1, 0])
def test_handles_cycles_and_non_converting_channels(spark, task_channels):
    journeys = [
        ["ad", "ad", "mail", WON],
        ["mail", "ad", WON],
        ["ad", "dead end", "dead end", LOST],
        ["blog", "mail", LOST],
        *[["mail", LOST], ["ad", WON], ["dead end", LOST]] * 60,
    ]
    result_df = markov.compute_markov_attribution(
        make_events_df(spark, journeys), task_channels
    )

    assert_same_rows(result_df, compute_expected_attribution("c", journeys))
    assert result_df.filter("channel = 'dead end'").first().removal_effect == 0


def test_handles_long_tail_of_rare_channels(spark):
    rng = Random(6)

    def sample_channel() -> str:
        return rng.choice(["ad", "ad", "mail", "blog", f"click {rng.randrange(500)}"])

    journeys = [
        [
            *(sample_channel() for _ in range(rng.randint(1, 5))),
            rng.choice([WON, LOST, LOST]),
        ]
        for _ in range(80)
    ]
    result_df = markov.compute_markov_attribution(
        make_events_df(spark, journeys), task_channels=6
    )
    assert_same_rows(result_df, compute_expected_attribution("c", journeys))


def test_job_count_is_stable_just_above_task_channel_limit(spark):
    def count_jobs(num_channels: int) -> int:
        journeys = [
            [f"c{n}"] * 10 + [WON if n % 2 else LOST] for n in range(num_channels)
        ]
        spark.sparkContext.setJobGroup(f"{num_channels} channels", "")
        rows = markov.compute_markov_attribution(
            make_events_df(spark, journeys)
        ).collect()
        assert all(
            row.credited_buyers == pytest.approx(int(row.channel[1:]) % 2)
            for row in rows
        )
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(
                f"{num_channels} channels"
            )
        )

    assert (
        abs(count_jobs(MAX_CHANNELS_PER_TASK + 1) - count_jobs(MAX_CHANNELS_PER_TASK))
        <= 5
    )

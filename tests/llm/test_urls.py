"""Test URL rules on handwritten cases and model scores against a Python reference. All URLs are synthetic."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest

from nightmart.llm.queries import URL_RULES
from nightmart.llm.urls import ALLOW, BLOCK, UrlModelSettings, UrlRule, filter_urls
from tests.llm.corpus import (
    ascii_lower,
    collect_by_key,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id BIGINT, url STRING"
ALLOW_AND_BLOCK_RULES = [UrlRule(ALLOW, "good.example"), UrlRule(BLOCK, "bad.example")]


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.ORG/es/X?q=/1#top": (
            "a.example.org",
            "/es/X",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/123": (
            "example.org",
            "/en/123",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "x://com/fr/a://b.com/de/": ("com", "/fr/a://b.com/de/", "com/fr/", ALLOW),
        "http://É.com/de/\nx": ("É.com", "/de/\nx", "com/de/", BLOCK),
        "http://example.org?x=/es/": ("example.org", "", None),
        "http://example.org:80/es/": ("example.org:80", "/es/", None),
        "http://borg/": ("borg", "/", None),
        "http://a.net/" + "é😀" * 50_000: ("a.net", "/" + "é😀" * 50_000, None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rows_by_id = collect_by_key(
        filter_urls(table(spark, PAGES_SCHEMA, enumerate(cases)), URL_RULES), "page_id"
    )

    for page_id, expected in enumerate(cases.values()):
        row = rows_by_id[page_id]
        assert (row.host, row.path, row.rule, row.verdict)[: len(expected)] == expected
        assert row.verdict in (ALLOW, BLOCK) and 0 <= row.block_probability <= 1


def test_scores_match_reference_witten_bell_models(spark):
    rng = Random(13)
    hosts = ["good.example", "bad.example", "other.example"]
    urls = [
        f"http://{rng.choice(hosts)}/{''.join(rng.choices('abAé😀/', k=rng.randrange(9)))}"
        for _ in range(90)
    ]

    def extract_ngrams(url: str) -> list[tuple[str, str]]:
        padded = f"\x02\x02\x02{ascii_lower(url)}\x03"
        return [(padded[i - 3 : i], padded[i]) for i in range(3, len(padded))]

    def compute_mean_log_likelihood(url: str, host: str) -> float:
        counts_by_context = defaultdict(Counter)
        for context, character in (
            ngram
            for train_url in set(urls)
            if host in train_url
            for ngram in extract_ngrams(train_url)
        ):
            for context_len in range(4):
                counts_by_context[context[3 - context_len :]][character] += 1
        total = 0.0
        for context, character in extract_ngrams(url):
            probability = 1 / 128
            for counts in filter(
                None,
                (
                    counts_by_context[context[3 - context_len :]]
                    for context_len in range(4)
                ),
            ):
                probability = (counts[character] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
            total += math.log(probability)
        return total / len(extract_ngrams(url))

    settings = UrlModelSettings(max_context=3, held_out_every=2**40)
    pages_df = table(spark, PAGES_SCHEMA, enumerate(urls))
    rows_by_id = collect_by_key(
        filter_urls(pages_df, ALLOW_AND_BLOCK_RULES, settings), "page_id"
    )
    for page_id, url in enumerate(urls):
        expected = compute_mean_log_likelihood(
            url, "bad."
        ) - compute_mean_log_likelihood(url, "good.")
        assert rows_by_id[page_id].score == pytest.approx(expected, abs=1e-4)


def test_model_classifies_urls_without_matching_rule(spark):
    rng = Random(14)
    words_by_label = {
        ALLOW: [
            "history",
            "garden",
            "recipe",
            "science",
            "library",
            "museum",
            "weather",
        ],
        BLOCK: ["casino", "xxx", "jackpot", "pillz", "bet777", "free-cash", "w1n"],
    }
    host_by_label = {ALLOW: "good.example", BLOCK: "bad.example"}
    labels = [rng.choice((ALLOW, ALLOW, ALLOW, BLOCK)) for _ in range(900)]
    urls = [
        f"https://{host_by_label[label] if page_id < 600 else f'site{page_id}.test'}/"
        + "/".join(rng.choices(words_by_label[label], k=rng.randint(3, 6)))
        for page_id, label in enumerate(labels)
    ]
    rows_by_id = collect_by_key(
        filter_urls(table(spark, PAGES_SCHEMA, enumerate(urls)), ALLOW_AND_BLOCK_RULES),
        "page_id",
    )

    assert all(rows_by_id[page_id].rule is None for page_id in range(600, 900))
    assert (
        sum(
            rows_by_id[page_id].verdict == labels[page_id]
            for page_id in range(600, 900)
        )
        >= 294
    )


@pytest.mark.parametrize(
    "rules", [[], ALLOW_AND_BLOCK_RULES], ids=["no rules", "nothing allowed"]
)
def test_unmatched_urls_default_to_allow_when_a_training_class_is_missing(spark, rules):
    rows = [(1, "http://bad.example/a")] * 2 + [(None, "http://bad.test/a")]
    verdicts_df = filter_urls(
        with_conflicting_columns(table(spark, PAGES_SCHEMA, rows)), rules
    )
    expected_row = (1, BLOCK if rules else ALLOW)
    assert collect_sorted_rows(verdicts_df, "page_id", "verdict") == [
        (None, ALLOW),
        expected_row,
        expected_row,
    ]


def test_rejects_rule_with_unknown_verdict(spark):
    with pytest.raises(ValueError, match="deny"):
        filter_urls(table(spark, PAGES_SCHEMA, []), [UrlRule("deny", "com")])

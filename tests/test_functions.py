"""Test column functions against Python's exact arithmetic, date handling and JSON parser."""

import json
from datetime import date, datetime, timezone
from decimal import Decimal
from fractions import Fraction
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from nightmart.functions.dates import (
    parse_compact_date,
    parse_iso_date,
    parse_iso_timestamp,
    to_utc_date,
    make_utc_timestamp,
)
from nightmart.functions.hashing import stable_hash, scale_hash_to_range
from nightmart.functions.json_text import (
    plain_notation_sql,
    parse_strict_object,
    parse_well_formed_object,
)
from nightmart.functions.measures import sums_or_zero
from nightmart.functions.money import (
    cast_decimals_to_double,
    to_money_decimal,
    rounded_ratio,
)
from tests.support import collect_sorted_rows


def evaluate_expression(spark, expression, **columns) -> list:
    df = spark.createDataFrame(pa.table(columns))
    return df.select(expression).toArrow().column(0).to_pylist()


def test_to_money_decimal_recovers_exact_value_from_double(spark):
    rng = Random(5)
    amounts = [
        Decimal(rng.randrange(-(10**n), 10**n)).scaleb(-6) for n in [4, 9, 15] * 500
    ]
    amounts += [
        Decimal("1000000000.000001"),
        Decimal("1234567890123.45"),
        Decimal("1e20"),
    ]
    assert (
        evaluate_expression(
            spark, to_money_decimal("x"), x=[float(amount) for amount in amounts]
        )
        == amounts
    )


@pytest.mark.parametrize("places", [2, 4])
def test_rounded_ratio_rounds_half_away_from_zero(spark, places):
    rng = Random(places)
    cents = [rng.randrange(-100_000, 100_000) for _ in range(3000)]
    divisors = [rng.choice([2, 8, -40, 200, 1600, 3, 7, 999_983]) for _ in cents]

    def round_half_away_from_zero(quotient: Fraction) -> float:
        units = int(abs(quotient) * 10**places + Fraction(1, 2))
        return (units if quotient >= 0 else -units) / 10**places

    amounts = [Decimal(value).scaleb(-2) for value in cents]
    assert evaluate_expression(
        spark, rounded_ratio("n", "d", places), n=amounts, d=divisors
    ) == [
        round_half_away_from_zero(Fraction(value, 100 * divisor))
        for value, divisor in zip(cents, divisors)
    ]


def test_rounded_ratio_is_null_for_null_operand_or_zero_divisor(spark):
    actual = evaluate_expression(
        spark, rounded_ratio("n", "d", 2), n=[1, None, 1, 0], d=[0, 1, None, 1]
    )
    assert actual == [None, None, None, 0.0]


def test_rounded_ratio_does_not_overflow_on_large_quotient(spark):
    actual = evaluate_expression(
        spark, rounded_ratio("n", "d", 4), n=[-(10**12)], d=[Decimal("0.000004")]
    )
    assert actual == [pytest.approx(-2.5e17)]


def test_parse_compact_date_accepts_only_valid_dates(spark):
    expected = {}
    for year in (0, 1, 999, 1900, 2000, 2020, 2021, 9999):
        for month in range(14):
            for day in range(33):
                try:
                    expected_date = date(year, month, day)
                except ValueError:
                    expected_date = None
                expected[f"{year:04}{month:02}{day:02}"] = expected_date
    malformed_dates = [
        "2021011",
        " 2021011",
        "2021011 ",
        "+2021011",
        "020210101",
        "20210101\n",
        "１２",
    ]
    expected |= dict.fromkeys([*malformed_dates, "2021-1-1", "210101.0", "", None])
    assert evaluate_expression(
        spark, parse_compact_date("x"), x=list(expected)
    ) == list(expected.values())


def test_parse_iso_date_is_strict(spark):
    texts = [
        "2020-02-29",
        "2021-02-29",
        "2021-1-5",
        "2021-01-05 ",
        "2021-01-05T00:00",
        "2021",
    ]
    assert evaluate_expression(spark, parse_iso_date(col("x")), x=texts) == [
        date(2020, 2, 29),
        *[None] * 5,
    ]


def test_timestamps_default_to_utc_without_offset(spark):
    texts = [
        "2021-01-05T23:00:00Z",
        "2021-01-05T23:00",
        "2021-01-06T01:00:00+02:00",
        "2021",
        "now",
    ]
    expected = datetime(2021, 1, 5, 23, tzinfo=timezone.utc)
    timestamp_col = parse_iso_timestamp(col("x"))

    assert evaluate_expression(spark, timestamp_col, x=texts) == [
        expected,
        expected,
        expected,
        None,
        None,
    ]
    assert evaluate_expression(
        spark, make_utc_timestamp(to_utc_date(timestamp_col), 23), x=texts[:1]
    ) == [expected]


def test_stable_hash_has_known_values(spark):
    hash_col = stable_hash(11, "a", "b")
    columns = {"a": ["x"], "b": [date(2021, 1, 1)]}

    assert evaluate_expression(spark, hash_col, **columns) == [262851095543623]
    assert evaluate_expression(
        spark, scale_hash_to_range(hash_col, 1, 3), **columns
    ) == [pytest.approx(1.7246)]


def test_json_parsers_accept_only_a_single_well_formed_object(spark):
    # Synthetic test data that includes deliberately malformed JSON.
    texts = [
        '{"n":1}',
        " {} ",
        '{"n":"x"}',
        '{"n":1,"n":2}',
        '{"n":[1,{"a":2}]}',
        '{"n":1} x',
    ]
    texts += [
        '{"n":1},{"n":2}',
        '{"n":1},"x":{}',
        '{"n":1}]',
        '{"n":[1,2,}]}',
        '{"z":[1,,2]}',
    ]
    texts += [
        "{'n':1}",
        '{"n":01}',
        '{"z":"a\nb"}',
        '{"z":"\\q"}',
        '{"n":1',
        "[{}]",
        "null",
        "",
    ]
    texts += [
        '{"n":1}],"x":[{"b":2}',
        '{"n":1}],"closed":true} junk',
        '{}],"items":[{},{"n":1}',
    ]
    rng = Random(1)
    valid_json = [
        '{"n":1}',
        '{"n":"x","s":[1.5,{"b":null}]}',
        '{"z":{"a":"\\"é"},"n":[true,{}]}',
    ]
    fuzz_tokens = [*'{}[]",:1-e\\ x', "],", '"x":[', '"items":[{},', "{}", "null", ""]
    for _ in range(20_000):
        text = rng.choice(valid_json)
        for _ in range(rng.randint(1, 3)):
            offset = rng.randint(0, len(text))
            text = (
                text[:offset]
                + rng.choice(fuzz_tokens)
                + text[offset + rng.randrange(2) :]
            )
        texts.append(text)

    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    schema = "n BIGINT, s STRING"
    actual = evaluate_expression(
        spark, parse_well_formed_object("x", schema).isNotNull(), x=texts
    )
    assert [
        text
        for text, is_parsed in zip(texts, actual)
        if is_parsed != is_json_object(text)
    ] == []
    actual = evaluate_expression(
        spark, parse_strict_object("x", schema).isNotNull(), x=texts
    )
    assert [
        text
        for text, is_parsed in zip(texts, actual)
        if is_parsed and not is_json_object(text)
    ] == []


def test_numbers_in_string_fields_keep_original_notation(spark):
    values = ["12345678.5", "0.0005", "-10000000.0", '"1.5E7"', "2.5", "7"]
    json_df = spark.createDataFrame(
        pa.table({"x": [f'{{"s": {value}}}' for value in values]})
    )
    parsed_df = json_df.withColumn("parsed", parse_strict_object("x", "s STRING"))

    rows = parsed_df.selectExpr(plain_notation_sql("parsed.s", "x")).collect()
    assert [text for (text,) in rows] == [value.strip('"') for value in values]


def test_extreme_values_affect_only_their_own_sums(spark):
    df = spark.sql(
        f"""VALUES ('huge', 1e22D, {2**63 - 1}), ('huge', 0.5D, 1), ('infinite', 1e300D, 0),
                   ('sound', 0.1D, 1), ('sound', 0.2D, 2) AS rows(client, spend, clicks)"""
    )
    totals_df = cast_decimals_to_double(
        df.groupBy("client").agg(
            *sums_or_zero("clicks", spend=to_money_decimal("spend"))
        )
    )
    assert collect_sorted_rows(totals_df) == [
        ("huge", None, 1e22),
        ("infinite", 0, 9e25),
        ("sound", 3, 0.3),
    ]


def test_type_mismatch_nulls_whole_object_only_in_strict_parser(spark):
    texts = ['{"n":2.5,"s":{"b": 1, "a": 2}}']
    schema = "n BIGINT, s STRING"

    assert evaluate_expression(spark, parse_strict_object("x", schema), x=texts) == [
        None
    ]
    assert evaluate_expression(
        spark, parse_well_formed_object("x", schema), x=texts
    ) == [{"n": None, "s": '{"b":1,"a":2}'}]

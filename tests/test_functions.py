from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from ritornello.functions import dates, numbers, payloads
from tests.comparing import collect_rows


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


@pytest.mark.parametrize("places", [0, 1, 2, 6])
def test_rounded_ratio_matches_decimal_arithmetic(spark, places):
    rng = Random(places)
    divisors = [2, 3, 32, 64, -8, 999]
    pairs = [
        (Decimal(rng.randint(-(10**9), 10**9)) / 100, rng.choice(divisors))
        for _ in range(500)
    ]
    pairs.append((Decimal("999999999999999999.99"), 2 * 10**18))
    input_df = spark.createDataFrame(pairs, "a decimal(20,2), b bigint")
    with localcontext(prec=60):
        expected = [
            ((a / b).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP),)
            for a, b in pairs
        ]
    assert (
        collect_rows(input_df.select(numbers.rounded_ratio(col("a"), col("b"), places)))
        == expected
    )


def test_rounded_mean_rounds_half_away_from_zero(spark):
    totals_df = spark.range(-2000, 2000).select(
        (col("id") * Decimal("0.01")).alias("a"), lit(32).alias("b")
    )
    mean = numbers.rounded_mean(totals_df.a, totals_df.b, "decimal(14,6)")
    assert (
        totals_df.where(
            mean == numbers.rounded_ratio(totals_df.a, totals_df.b, 6)
        ).count()
        == 4000
    )


def test_format_percent(spark):
    cases = [(1, 16, 1), (0, 3, 2), (12345, 1, 1), (-1, 800, 2), (1, 0, 2)]
    formatted = evaluate(
        spark,
        *(
            numbers.format_percent(lit(numerator), lit(denominator), places)
            for numerator, denominator, places in cases
        ),
    )
    assert formatted == ("6.3%", "0.00%", "1234500.0%", "-0.13%", None)


def test_sum_of_rounded_shares_can_exceed_amount_by_one_cent(spark):
    cases = [
        (amount, share) for amount in ("8.95", "-8.95") for share in ("0.70", "0.30")
    ]
    shares = evaluate(
        spark,
        *(
            numbers.apply_share(lit(Decimal(amount)), Decimal(share))
            for amount, share in cases
        ),
    )
    assert shares == tuple(map(Decimal, ("6.27", "2.69", "-6.27", "-2.69")))


def test_month_diff_counts_calendar_month_boundaries(spark):
    january = lit(date(2026, 1, 31))
    february = lit(date(2026, 2, 1))
    assert evaluate(
        spark, dates.month_diff(january, february), dates.month_diff(february, january)
    ) == (1, -1)


def test_ascending_returns_null_for_reversed_range(spark):
    assert evaluate(
        spark, dates.ascending(lit(0), lit(-1)), dates.ascending(lit(0), lit(0))
    ) == (None, [0])


def test_month_closes_on_first_day_of_next_month():
    assert (
        dates.last_closed_month_end(date(2024, 3, 1))
        == dates.last_closed_month_end(date(2024, 3, 31))
        == date(2024, 2, 29)
    )


def test_parse_json_object_accepts_only_a_single_valid_object(spark):
    # All but the first three payloads are deliberately invalid.
    valid_payloads = ["{}", ' {"a": 1} ', '{"other": {"a": [1]}}']
    invalid_payloads = [
        None,
        "",
        "null",
        "1",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        '[{"a": 1}]',
        "{'a': 1}",
        '{"a": NaN}',
    ]
    input_df = spark.createDataFrame(
        [(text,) for text in valid_payloads + invalid_payloads], "payload string"
    )
    assert collect_rows(
        input_df.where(payloads.parse_json_object(col("payload"), ["a"]).isNotNull())
    ) == [(text,) for text in valid_payloads]


def test_parse_json_object_rejects_injected_sentinel_and_handles_large_payloads(spark):
    # The payloads are synthetic, and the invalid ones are deliberately malformed.
    nested_array = "[" * 200_000 + "]" * 200_000
    long_string = 'k\\"' * 60_000
    ignored_fields = [
        f'"x": {nested_array}',
        f'"{long_string}": 0',
        f'"x": {{"{long_string}" : []}}',
        f'"x": {"9" * 5000}',
        f'"x": "{long_string}: ["',
    ]
    valid_payloads = [
        f'{{{field}, "a": "kept: ["}}'
        for field in (*ignored_fields, '"_end_of_payload": 5')
    ]
    invalid_payloads = [
        '{"a": 1},{"_end_of_payload":true}] x',
        f'{{"{long_string}\\q": 0}}',
        f'{{"x": {nested_array[:-1]}}}',
        f'{{"{long_string}',
    ]
    input_df = spark.createDataFrame(
        [
            (text,)
            for text in (*valid_payloads, f'{{"a": {nested_array}}}', *invalid_payloads)
        ],
        "payload string",
    )
    parsed = payloads.parse_json_object(col("payload"), ["a"])
    actual = collect_rows(
        input_df.select(
            parsed.isNotNull(), payloads.try_cast_variant(parsed["a"], "string")
        )
    )
    assert actual == [(True, "kept: [")] * len(valid_payloads) + [(True, None)] + [
        (False, None)
    ] * len(invalid_payloads)


@pytest.mark.parametrize(
    ("column_type", "fitting", "unfitting"),
    [
        (
            "int",
            {"7": 7, '"-7"': -7},
            ["7.5", "2147483648", '"7 "', "true", '""', "[7]"],
        ),
        (
            "bigint",
            {"9223372036854775807": 2**63 - 1},
            ["9223372036854775808", '"1e3"'],
        ),
        (
            "decimal(10,2)",
            {"1.005": Decimal("1.01"), '"-2.675"': Decimal("-2.68"), "1e2": 100},
            ["1e8", '"NaN"'],
        ),
        (
            "date",
            {'"2024-02-29"': date(2024, 2, 29)},
            ['"2026-02-29"', '"2026"', '"2026-1-1"', '"2026-01-01T00"'],
        ),
        (
            "timestamp_ntz",
            {'"2026-03-08T02:30:00"': datetime(2026, 3, 8, 2, 30)},
            ['"2026-03-08T02:30:00Z"', "0"],
        ),
        ("boolean", {"false": False}, ['"true"', "1", '"maybe"']),
        ("string", {'" ñ "': " ñ ", '""': "", '"null"': "null"}, ["1", "{}", "null"]),
    ],
)
def test_try_cast_variant_casts_only_compatible_values(
    spark, column_type, fitting, unfitting
):
    input_df = spark.createDataFrame(
        [(f'{{"a": {text}}}',) for text in [*fitting, *unfitting]], "payload string"
    )
    cast_col = payloads.try_cast_variant(
        payloads.parse_json_object(col("payload"), ["a"])["a"], column_type
    )
    assert [value for (value,) in input_df.select(cast_col).collect()] == [
        *fitting.values(),
        *[None] * len(unfitting),
    ]

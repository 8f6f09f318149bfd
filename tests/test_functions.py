"""Compare column expressions with plain Python, using all short strings built from edge-case characters."""

import re
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP
from itertools import product
from zoneinfo import ZoneInfo

import pytest

from tablewarden.functions.conversion import parse_as_type
from tablewarden.functions.keys import key_text, deterministic_tag
from tablewarden.functions.predicates import like, rows_differ
from tablewarden.functions.times import to_local_date, week_start
from tablewarden.session import create_summary_df
from tests.seeds import D
from tests.support import assert_rows, collect_rows


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def create_text_df(spark, strings):
    return create_summary_df(spark, [(text,) for text in strings], "text string")


def test_numbers_are_parsed_strictly(spark):
    def compute_expected(text):
        trimmed = text.strip(" ")
        if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", trimmed):
            return text, None, None
        int_value = (
            int(trimmed)
            if "." not in trimmed and -(2**31) <= int(trimmed) < 2**31
            else None
        )
        decimal_value = D(trimmed).quantize(D("0.01"), ROUND_HALF_UP)
        return text, int_value, decimal_value if abs(decimal_value) < 10_000 else None

    strings = generate_all_strings("059.-+ e", 5) + [
        "2147483647",
        "-2147483648",
        "2147483648",
        "-9999.995",
        "-0.005",
        "5\n",
    ]
    parsed_df = create_text_df(spark, strings).select(
        "text", parse_as_type("text", "int"), parse_as_type("text", "decimal(6,2)")
    )
    assert_rows(parsed_df, map(compute_expected, strings))


@pytest.mark.parametrize(
    ("pattern", "regex"), [("a_%", "a.+"), ("%a", ".*a"), (r"a\_", "a_"), ("aA", "aA")]
)
def test_like_with_prefix_filter_preserves_like_semantics(spark, pattern, regex):
    strings = generate_all_strings("aA_\n😀", 3)
    expected = [(text,) for text in strings if re.fullmatch(regex, text, re.DOTALL)]
    assert_rows(create_text_df(spark, strings).filter(like("text", pattern)), expected)


def test_rows_differ_under_three_valued_logic(spark):
    def compute_expected(left, right):
        comparisons = [
            None if None in pair else pair[0] != pair[1] for pair in zip(left, right)
        ]
        return True if True in comparisons else None if None in comparisons else False

    cases = list(enumerate(product(product((1, 2, None), repeat=2), repeat=2)))
    df = create_summary_df(
        spark,
        [(i, *c) for i, c in cases],
        "i int, l struct<a int, b int>, r struct<a int, b int>",
    )
    assert_rows(
        df.select("i", rows_differ("l", "r", "ab")),
        [(i, compute_expected(*case)) for i, case in cases],
    )


def test_distinct_keys_serialize_to_distinct_strings(spark):
    keys = list(product([None, *generate_all_strings("1:-", 3)], repeat=2))
    assert len(
        collect_rows(
            create_summary_df(spark, keys, "a string, b string").selectExpr(
                key_text("a", "b")
            )
        )
    ) == len(keys)


def test_tags_depend_on_key_and_seed_but_not_on_partitioning(spark):
    def collect_tags(seed, n_partitions):
        return collect_rows(
            spark.range(200, numPartitions=n_partitions).select(
                "id", deterministic_tag("T", ["id"], seed)
            )
        )

    assert collect_tags(1, 1) == collect_tags(1, 7) != collect_tags(2, 1)


@pytest.mark.parametrize("zone", ["UTC", "Europe/Amsterdam"])
def test_local_dates_around_dst_transitions_and_epoch(spark, zone):
    starts = [
        datetime(*day, tzinfo=UTC)
        for day in ((2024, 10, 26), (2025, 3, 29), (1969, 12, 31))
    ]
    offsets = [
        timedelta(hours=hour, microseconds=micro)
        for hour in range(60)
        for micro in (-1, 0)
    ]
    timestamps = [start + offset for start in starts for offset in offsets]
    local_dates = [ts.astimezone(ZoneInfo(zone)).date() for ts in timestamps]
    df = create_summary_df(spark, [(ts,) for ts in timestamps], "at timestamp")
    expected = [
        (ts, day, day - timedelta(days=day.weekday()))
        for ts, day in zip(timestamps, local_dates)
    ]
    assert_rows(
        df.select("at", to_local_date("at", zone), week_start("at", zone)), expected
    )

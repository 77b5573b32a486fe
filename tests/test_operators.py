import datetime as dt
from collections import Counter
from itertools import combinations, product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, least, lit, when
from caseloom.operators import shape
from caseloom.operators.completeness import field_completeness
from caseloom.operators.components import connected_components
from caseloom.operators.intervals import find_date_gaps, count_overlaps
from caseloom.operators.keyed import first_per_key, latest_per_key
from caseloom.operators.ordered import (
    head_and_tail,
    concat_in_order,
    with_row_number,
    with_running_values,
)
from caseloom.operators.rules import ValidationRule, rule_failures, summarize_validation
from caseloom.operators.similarity import find_near_duplicates, edit_distance_join
from caseloom.sources.tables import create_local_df
from tests.support import assert_rows, edit_distance


def test_running_values_carry_across_chunks_of_large_groups(spark):
    rng = Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randrange(300)}"]),
            seq,
            rng.choice([None, -2, 5]),
            None,
        )
        for seq in sorted(rng.sample(range(-(2**61), 2**61), 4000))
    ]
    for index in rng.sample(range(4000), 25):
        rows[index] = (*rows[index][:3], f"mark {index}")
    totals, last_marks, expected = Counter(), {}, []
    for key, seq, amount, mark in rows:
        totals[key] += amount or 0
        expected.append((key, seq, amount, mark, totals[key], last_marks.get(key)))
        last_marks[key] = mark or last_marks.get(key)

    df = create_local_df(
        spark, rows, "key STRING, seq BIGINT, amount INT, mark STRING"
    ).repartition(5)
    result_df = with_running_values(
        df,
        ["key"],
        ["seq"],
        totals={"sum": col("amount")},
        previous={"last": col("mark")},
    )
    assert_rows(result_df, expected)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.sets(st.tuples(st.integers(0, 3), st.text(max_size=3)), max_size=200),
    st.integers(1, 5),
)
def test_row_numbers_are_consecutive_regardless_of_partitioning(
    spark, rows, num_partitions
):
    df = create_local_df(spark, list(rows), "rank INT, name STRING").repartition(
        num_partitions
    )
    assert_rows(
        with_row_number(df, "n", ["rank", "name"]),
        [(*row, n) for n, row in enumerate(sorted(rows), start=1)],
    )


def test_concat_preserves_order_across_chunks(spark):
    df = spark.range(3000).select(
        "id", (col("id") < 2990).alias("key"), col("id").cast("string").alias("text")
    )
    expected = [
        (True, 2990, ";".join(map(str, range(2990)))),
        (False, 10, ";".join(map(str, range(2990, 3000)))),
    ]
    assert_rows(
        concat_in_order(df.repartition(4), ["key"], "text", ["id"], ";"), expected
    )


def test_head_and_tail_can_overlap(spark):
    assert_rows(
        head_and_tail(spark.range(3), ["id"], 2),
        [("head", 1, 0), ("head", 2, 1), ("tail", 1, 1), ("tail", 2, 2)],
    )


def test_deduplication_preserves_nulls_in_selected_row(spark):
    df = create_local_df(
        spark,
        [("a", 1, "x"), ("a", 2, None), (None, 1, "y")],
        "key STRING, seq INT, `a.b` STRING",
    )
    assert_rows(latest_per_key(df, ["key"], ["seq"]), [("a", 2, None), (None, 1, "y")])
    assert_rows(first_per_key(df, ["key"], ["seq"]), [("a", 1, "x"), (None, 1, "y")])


def test_reshaping(spark):
    df = create_local_df(
        spark, [("1", "2", None), ("1", "x", "3")], "a STRING, `b.c` STRING, d STRING"
    )
    assert shape.select_by_position(df, 2, ["x", "y"]).first().asDict() == {
        "x": "2",
        "y": None,
    }
    assert_rows(
        shape.conform_columns(df, ["absent", "b.c"]), [(None, "2"), (None, "x")]
    )
    assert_rows(
        shape.filter_rows(df, equals={"a": "1"}, excludes={"d": "9"}), [("1", "x", "3")]
    )
    assert_rows(
        shape.union_by_name([df.select("a").limit(1), df.select("d").dropna()]),
        [("1", None), (None, "3")],
    )
    with pytest.raises(ValueError, match="cannot take"):
        shape.select_by_position(df, 3, ["x", "y"])


def test_completeness_always_has_an_overall_row(spark):
    df = create_local_df(spark, [(dt.date(2020, 1, 1), "x")], "day DATE, a STRING")
    profile_df = field_completeness(df, ["a", "absent"], "day", dt.date(2021, 1, 1))
    assert_rows(
        profile_df,
        [
            ("a", "Overall", 1, "Overall", 0, 0),
            ("absent", "Overall", 2, "Overall", 0, 0),
        ],
    )


def test_validation_rules_fail_on_null(spark):
    df = create_local_df(spark, [(1, 5), (2, -1), (3, -1), (4, None)], "id INT, n INT")
    rules = [
        ValidationRule("positive", "n", col("n") > 0),
        ValidationRule("has_id", "id", col("id").isNotNull()),
    ]
    assert_rows(
        rule_failures(df, rules, ["id"]),
        [(2, "positive", "-1"), (3, "positive", "-1"), (4, "positive", None)],
    )
    expected_summary = [
        ("positive", 4, 3, 2, False, "3 of 4 rows fail"),
        ("has_id", 4, 0, 0, True, None),
    ]
    assert_rows(summarize_validation(df, rules, []), expected_summary)
    with pytest.raises(ValueError, match="name of its own"):
        summarize_validation(df, rules * 2, [])


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(0, 2), (1, 3), (2, 6), (3, 1000)]
)
def test_edit_distance_join_matches_brute_force(spark, max_distance, max_bucket):
    rng = Random(max_distance)
    texts = sorted(
        {
            rng.choice(["", "ann "]) + "".join(rng.choices("ab𝒜", k=rng.randrange(6)))
            for _ in range(260)
        }
    )
    distances = [
        (left, right, edit_distance(left, right))
        for left, right in product(texts[::2], texts)
    ]
    left_df, right_df = (
        create_local_df(spark, [(text,) for text in side], "text STRING")
        for side in (texts[::2], texts)
    )
    pairs_df = edit_distance_join(
        left_df, right_df, "text", max_distance, max_bucket=max_bucket
    )
    assert_rows(pairs_df, [pair for pair in distances if pair[2] <= max_distance])

    self_join_df = edit_distance_join(
        left_df, None, "text", max_distance, max_bucket=max_bucket
    )
    normalized_df = self_join_df.select(
        least("left_text", "right_text"),
        greatest("left_text", "right_text"),
        "distance",
    )
    assert_rows(
        normalized_df,
        [
            (a, b, n)
            for a, b, n in distances
            if n <= max_distance and a <= b and b in texts[::2]
        ],
    )


def test_edit_distance_join_handles_small_and_large_groups(spark):
    rng = Random(4)
    texts = sorted({"".join(rng.choices("abc", k=rng.randrange(7))) for _ in range(80)})
    groups = {size: rng.sample(texts, size) for size in (1, 5, 36, 37, len(texts))}
    df = create_local_df(
        spark,
        [(size, text) for size in groups for text in groups[size]],
        "size INT, text STRING",
    )
    pairs_df = edit_distance_join(df, None, "text", 2, ["size"], max_bucket=6)
    text_cols = ("left_text", "right_text")
    distances = [
        (size, a, b, edit_distance(a, b))
        for size in groups
        for a, b in product(groups[size], repeat=2)
    ]
    expected = [(size, a, b, n) for size, a, b, n in distances if a <= b and n <= 2]
    assert_rows(
        pairs_df.select("size", least(*text_cols), greatest(*text_cols), "distance"),
        expected,
    )


def test_near_duplicate_pairs_are_unique_for_repeated_values(spark):
    df = spark.range(700).select(
        "id",
        lit(1).alias("block"),
        when(col("id") < 650, "ann").otherwise("an").alias("name"),
    )
    pairs_df = find_near_duplicates(df, "id", "name", 2, ["block"])
    counts_df = pairs_df.filter(col("id_a") < col("id_b")).agg(
        count("*"), count_distinct("id_a", "id_b"), F.sum("distance")
    )
    assert tuple(counts_df.first()) == (700 * 699 // 2, 700 * 699 // 2, 650 * 50)


@pytest.mark.parametrize("links_held", [40, 10_000])
def test_connected_components_resolve_long_chains_across_partitions(
    spark, setting, links_held
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = Random(2).sample(range(1500), 1500)
    edges = [
        *zip(chain, chain[1:]),
        *((2999, leaf) for leaf in range(2000, 2999)),
        (5000, 5000),
        (6000, None),
    ]
    result_df = connected_components(
        create_local_df(spark, edges, "a INT, b INT").repartition(8),
        "a",
        "b",
        links_held,
    )
    assert_rows(
        result_df,
        [(node, 0) for node in range(1, 1500)]
        + [(node, 2000) for node in range(2001, 3000)],
    )


def test_overlap_counts_match_brute_force(spark):
    rng = Random(3)
    intervals = [
        (rng.choice("aab"), interval_id, start, start + rng.randint(1, 4))
        for interval_id in range(300)
        for start in [rng.randrange(99)]
    ]
    overlaps = Counter()
    for left, right in combinations(intervals, 2):
        if left[0] == right[0] and left[2] < right[3] and right[2] < left[3]:
            overlaps.update([left, right])
    df = create_local_df(spark, intervals, "key STRING, id INT, start INT, end INT")
    assert_rows(
        count_overlaps(df, ["key"], "id", "start", "end"),
        [(*row, overlaps[row]) for row in intervals],
    )


def test_date_gaps_include_range_boundaries(spark):
    days = [dt.date(2021, 1, day_of_month) for day_of_month in range(1, 10)]
    df = create_local_df(
        spark, [("a", days[3]), ("a", days[3]), ("b", days[0])], "key STRING, day DATE"
    )
    expected_gaps = [
        ("a", days[1], days[2], 2),
        ("a", days[4], days[4], 1),
        ("b", days[1], days[4], 4),
    ]
    assert_rows(find_date_gaps(df, ["key"], "day", days[1], days[4]), expected_gaps)

"""Tests that row numbers and running totals are exact when a group spans many partitions."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from lapsewatch.operators import ordering
from lapsewatch.session import create_small_df
from tests.support import index_rows_by

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_row_numbers_follow_code_point_order(spark):
    ids = [str(number) for number in range(500)] + ["", " 7", "Z", "é", "ｕ", "😀"]
    random.Random(1).shuffle(ids)
    df = create_small_df(spark, [(value,) for value in ids], "id string").repartition(5)
    numbered_df, count = ordering.with_row_number(df, ["id"])
    assert count == len(ids)
    assert dict(numbered_df.select("place", "id").collect()) == dict(
        enumerate(sorted(ids), start=1)
    )


def test_running_totals_accumulate_across_buckets_within_group(spark):
    group_sizes = {"hot": 900, None: 60, "single": 1}
    rows = [
        (group, key, key % 7)
        for group, size in group_sizes.items()
        for key in range(size)
    ]
    df = create_small_df(spark, rows, "group string, key int, amount bigint")
    totals_df = ordering.with_running_totals(df, ["group"], -col("key"), ["amount"])
    result = index_rows_by(totals_df, "group", "key")
    for group, size in group_sizes.items():
        keys = range(size - 1, -1, -1)
        expected = list(accumulate(key % 7 for key in keys))
        assert [result[group, key].running_amount for key in keys] == expected
        assert {result[group, key].total_amount for key in keys} == {expected[-1]}


def test_lead_values_cross_buckets_but_not_groups(spark):
    rows = [(group, key, key % 3 or None) for group in "ab" for key in range(400)]
    df = create_small_df(spark, rows, "group string, key int, mark int")
    totals_df = ordering.with_running_totals(
        df, ["group"], col("key"), ["key"], ["key", "mark"]
    )
    for (_, key), row in index_rows_by(totals_df, "group", "key").items():
        expected_lead = (key + 1, (key + 1) % 3 or None) if key < 399 else (None, None)
        assert (row.next_key, row.next_mark) == expected_lead


def test_skewed_group_is_split_into_balanced_buckets(spark):
    df = spark.range(8_000).withColumn("group", lit("hot"))
    bucket_counts_df = (
        ordering.assign_range_buckets(df, ["group"], col("id"))
        .groupBy(ordering.SLICE)
        .count()
    )
    assert max(row["count"] for row in bucket_counts_df.collect()) < 1_500


def test_top_n_rows_break_ties_by_name(spark):
    df = create_small_df(
        spark, [("c", 1), ("b", 5), ("a", 5), ("d", 9)], "name string, n int"
    )
    top_df = ordering.get_top_n_rows(df, 3, "n", "name")
    assert sorted(top_df.select("place", "name").collect()) == [
        (1, "d"),
        (2, "a"),
        (3, "b"),
    ]

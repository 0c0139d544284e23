"""Tests for the query plan properties needed to handle large and skewed inputs."""

import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from forecourt.jobs import discover_jobs
from forecourt.operators import clusters, lifecycle
from forecourt.operators.joins import join_lookup
from forecourt.operators.ranking import first_per_key, add_running_total
from forecourt.plans import (
    forecasts,
    listing_loads_sql,
    snapshot_reports,
    snapshot_reports_sql,
    stocking,
)
from forecourt.plans.ledger import read_comparisons
from forecourt.sources.warehouse import read_listings
from tests.support import (
    assert_same_rows,
    append_input_file,
    get_physical_plan,
    read_input_rows,
    run_sql,
)


@pytest.fixture
def nothing_is_small(spark):
    """Return a session with auto-broadcast off and tiny AQE thresholds to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    return session


def make_skewed_df(spark, num_rows: int):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1_000)
    return spark.range(num_rows, numPartitions=8).withColumn("key", key)


def test_join_lookup_uses_skew_join_between_aggregations(nothing_is_small):
    skewed_df = make_skewed_df(nothing_is_small, 200_000)
    joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    totals_df = joined_df.groupBy("key").agg(F.sum("id"), count("*") == F.max("count"))
    assert all(row[-1] for row in totals_df.collect())
    assert "skew=true" in get_physical_plan(totals_df)


def test_first_per_key_deduplicates_before_shuffle(spark):
    plan = get_physical_plan(first_per_key(make_skewed_df(spark, 100), ["key"], ["id"]))
    assert "row_number(), 1, Partial" in plan


def test_running_total_spreads_hot_key_across_partitions(nothing_is_small):
    skewed_df = make_skewed_df(nothing_is_small, 40_000)
    totals_df = add_running_total(skewed_df, ["key"], ["id"], col("id"), "total")
    totals_pdf = (
        totals_df.withColumn("task", spark_partition_id()).toPandas().sort_values("id")
    )
    for _, group in totals_pdf.groupby("key"):
        assert list(group.total) == list(accumulate(group.id))
    assert totals_pdf[totals_pdf.key == 0].task.nunique() > 1


def test_predicate_pushdown_and_column_pruning(spark, small):
    plan = get_physical_plan(forecasts.weekly_market(spark, small))
    assert (
        "ReadSchema: struct<price:double,city:string,date_posted:timestamp_ntz>" in plan
    )
    assert "GreaterThan(price,100000.0)" in plan
    assert "mileage" not in get_physical_plan(
        snapshot_reports.market_flow_by_city(spark, small)
    )


def test_fast_movers_uses_two_shuffles(spark, small):
    assert (
        len(
            re.findall(
                r"\(\d+\) Exchange",
                get_physical_plan(stocking.fast_movers(spark, small)),
            )
        )
        == 2
    )


@pytest.mark.parametrize(
    "name", ["market_flow_by_city", "snapshot_health", "returned_listings"]
)
def test_snapshot_reports_run_without_broadcast(nothing_is_small, rough, name):
    result_df = discover_jobs()[name](nothing_is_small, rough)
    assert_same_rows(
        result_df, run_sql(rough, getattr(snapshot_reports_sql, name.upper()))
    )
    assert "Broadcast" not in get_physical_plan(result_df)


def test_snapshot_comparison_uses_one_shuffle(spark, small, tmp_path):
    append_input_file(
        tmp_path, "listing_snapshots", read_input_rows(small, "listing_snapshots")
    )
    assert (
        len(
            re.findall(
                r"\(\d+\) Exchange",
                get_physical_plan(read_comparisons(spark, tmp_path)),
            )
        )
        == 1
    )


def test_hot_listing_id_is_deduplicated_before_shuffle(
    spark, small, tmp_path, monkeypatch
):
    monkeypatch.setattr(lifecycle, "HOT_ID_CARDS", 100)
    cards = read_input_rows(small, "listing_snapshots")
    skewed_cards = [
        card | {"listing_id": 7} if card["row_no"] % 3 == 0 else card for card in cards
    ]
    append_input_file(tmp_path, "listing_snapshots", skewed_cards)
    append_input_file(
        tmp_path, "listing_master", read_input_rows(small, "listing_master")
    )
    comparisons_df = read_comparisons(spark, tmp_path)
    partial_dedup_pattern = r"\[listing_id#\w+, as_of#\w+\].*row_number\(\), 1, Partial"
    assert re.search(partial_dedup_pattern, get_physical_plan(comparisons_df))
    assert_same_rows(comparisons_df, run_sql(tmp_path, listing_loads_sql.SNAPSHOT_DIFF))


def test_profile_clusters_scans_listings_once(spark, small):
    clustered_df = read_listings(spark, small).withColumn(
        "cluster", col("listing_id") % 3
    )
    assert (
        get_physical_plan(clusters.profile_clusters(clustered_df)).count("ReadSchema")
        == 1
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("weekly_forecast", "city"),
        ("weekly_forecast_components", "city"),
        ("recommend_markdown", "title"),
        ("model_markdown_curve", "title"),
    ],
)
def test_job_filter_is_pushed_down_without_changing_values(spark, small, name, column):
    all_rows = discover_jobs()[name](spark, small).collect()
    filter_value = min((row[column] for row in all_rows), key=len)
    filtered_df = discover_jobs()[name](spark, small, **{column: filter_value})
    assert f"EqualTo({column},{filter_value})" in get_physical_plan(filtered_df)
    assert_same_rows(
        filtered_df, [row for row in all_rows if row[column] == filter_value]
    )

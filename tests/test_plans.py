"""Plan shape and partition independence of the main jobs over the small stored tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators.ranking import rank_within, top_n
from shelfwatch.plans import history, reporting


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns(spark, data_dir):
    plan = _plan(history.new_product_ids(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<scrape_run_id:bigint,source_name:string,external_id:string>" in plan
    assert "payload" not in plan


def test_rank_within_matches_row_number_for_any_partitioning(spark, data_dir):
    snaps = spark.read.parquet(f"{data_dir}/odd/product_snapshots.parquet")
    order = [F.col("product_name").asc(), F.col("id").asc()]
    expected = sorted(tuple(r) for r in top_n(snaps, ["source_name"], order, 10**9).select("id", "rank").collect())
    for parts in (1, 3, 11):
        got = rank_within(snaps.repartition(parts), ["source_name"], order).select("id", "rank").collect()
        assert sorted(tuple(r) for r in got) == expected


def test_jobs_do_not_depend_on_partitioning(spark, data_dir):
    folder = f"{data_dir}/odd"
    base = sorted(tuple(r) for r in history.price_change_events(spark, folder).collect())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        split = sorted(tuple(r) for r in history.price_change_events(spark, folder).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert split == base


def test_one_shop_reports_scan_only_that_shop(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    name = spark.read.parquet(f"{folder}/shops.parquet").agg({"name": "min"}).first()[0]
    built = reporting.build_reports(spark, folder, source=name)
    assert f"EqualTo(source_name,{name})" in _plan(built.stored)
    assert f"EqualTo(source_name,{name})" in _plan(built.runs)

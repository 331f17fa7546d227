"""Force the code paths for large or skewed data on small tables and verify exact results."""

import random
import re
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from loanatlas import LendingTables, scratch
from loanatlas.operators import history, networks, proximity, sequences
from loanatlas.operators.skew import hot_keys
from loanatlas.plans import devices_sql, hotspots, hotspots_sql, signals_sql
from loanatlas.plans.catalog import all_plans
from loanatlas.sources import files
from tests.support import (
    KM_PER_DEGREE,
    START,
    make_application,
    assert_matches_sql,
    collect_by_key,
    east,
    get_query_plan,
    settings,
    make_square,
)

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
MAX_JIT_METHOD_BYTES = 8000

SPLIT_OPERATORS = {
    "history": (
        partial(history.signals_at_submission, rows_per_task=5),
        signals_sql.SIGNALS_AT_SUBMISSION,
    ),
    "colocation": (
        partial(proximity.colocated_applications, rows_per_shard=2),
        signals_sql.COLOCATED_APPLICATIONS,
    ),
    "pairs": (
        partial(networks.linked_customer_pairs, rows_per_shard=1),
        devices_sql.LINKED_CUSTOMER_PAIRS,
    ),
}


@pytest.mark.parametrize("name", SPLIT_OPERATORS)
def test_splitting_hot_keys_preserves_results(spark, awkward_sample, name):
    operator, reference_sql = SPLIT_OPERATORS[name]
    applications_df = LendingTables.in_folder(spark, awkward_sample).applications()
    with settings(spark, NO_BROADCAST):
        assert_matches_sql(operator(applications_df), awkward_sample, reference_sql)


def test_skewed_hour_is_split_across_partitions_and_matches_plain_lag(
    spark, source, monkeypatch
):
    def make_row(n):
        minutes = 30 if n % 3 == 0 else n % 60 if n % 3 == 1 else n % 500 - 200
        return make_application(
            f"A{n * 7919 % 3001}", f"C{n % 5 // 4 * n}", minutes, east(n % 97 * 9)
        )

    folder = source(
        fact_loan_application=[
            *map(make_row, range(3000)),
            *map(make_row, range(0, 3000, 7)),
        ]
    )
    monkeypatch.setattr(sequences, "ROWS_PER_RUN", 60)
    partitioned_df = LendingTables.in_folder(spark, folder).applications_by_hour(
        "customer_id", "event_ts"
    )
    assert (
        partitioned_df.groupBy("customer_id", "run_of_event_ts")
        .count()
        .filter("count > 150")
        .isEmpty()
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            max(
                collect_by_key(
                    partitioned_df.groupBy(F.spark_partition_id()).count(), "count"
                ).values()
            )
            < 900
        )
    velocity_df = all_plans()["travel_velocity"](spark, folder)
    assert_matches_sql(velocity_df, folder, signals_sql.TRAVEL_VELOCITY)


def test_every_hot_key_gets_expected_shard_count(spark):
    sizes_df = spark.range(1, 3001).selectExpr("id", "id * 20 AS size")
    assert collect_by_key(hot_keys(sizes_df, "size", 10), "shards") == {
        n: 2 * n for n in range(1, 3001)
    }


@pytest.mark.parametrize("name, joins", [("fraud_signals", 2)])
def test_hot_device_customer_and_tile_keys_trigger_skew_joins(
    spark, source, capsys, name, joins
):
    def make_row(n):
        key = n if n % 2 else 0
        return make_application(f"A{n}", f"C{key}", n, east(key), device=f"D{key}")

    zone = {
        "zone_id": 1,
        "valid_from": START.date(),
        "boundary": make_square(99.999, -0.001, 0.002),
    }
    folder = source(
        fact_loan_application=map(make_row, range(4000)),
        dim_customer=[{"customer_id": f"C{n}"} for n in range(4000)],
        watch_zone=[zone],
    )
    skew_join_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, NO_BROADCAST | skew_join_conf):
        result_df = all_plans()[name](spark, folder)
        result_df.collect()
        final_plan = get_query_plan(result_df, capsys).partition("== Initial Plan ==")[
            0
        ]
    assert final_plan.count("skew=true") >= joins


@pytest.mark.parametrize(
    "name, shuffles, scans",
    [
        ("fraud_signals", 9, 3),
        ("travel_velocity", 2, 1),
        ("report_impossible_travel", 5, 2),
        ("device_ring_clusters", 6, 2),
        ("report_portfolio_by_province", 5, 3),
    ],
)
def test_core_plans_stay_within_shuffle_and_scan_limits(
    spark, small_sample, capsys, name, shuffles, scans
):
    with settings(spark, NO_BROADCAST):
        plan_tree = get_query_plan(
            all_plans()[name](spark, small_sample), capsys
        ).partition("\n\n")[0]
    assert (
        plan_tree.count("Exchange") <= shuffles
        and plan_tree.count("Scan parquet") <= scans
    )
    assert "Expand" not in plan_tree


@pytest.mark.parametrize(
    "name, copying", [("lending_metrics", "Expand"), ("metrics_cube", "Expand")]
)
def test_measures_are_preaggregated_before_grouping_set_expansion(
    spark, small_sample, capsys, name, copying
):
    with settings(spark, NO_BROADCAST):
        plan_tree = get_query_plan(
            all_plans()[name](spark, small_sample), capsys
        ).partition("\n\n")[0]
    assert "HashAggregate" in plan_tree.partition(copying)[2].partition("Join")[0]
    assert plan_tree.count("Scan parquet") == 5


@pytest.mark.parametrize("name", ["fraud_networks", "hops_to_fraud"])
def test_networks_spanning_multiple_tasks_match_sql(spark, source, name):
    edges = [(f"L{n + step}", f"link {n}") for n in range(21) for step in (0, 1)]
    edges += [(f"H{n}", "hub") for n in range(30)]
    edges += [
        (f"H{n + step}", f"home {n}") for n in range(25, 60) if n % 6 for step in (0, 1)
    ]
    rows = [
        make_application(
            f"{customer} {device}",
            customer,
            device=device,
            is_fraud=customer[1:] == "0",
        )
        for customer, device in edges
    ]
    folder = source(fact_loan_application=rows)
    applications_df = LendingTables.in_folder(spark, folder).applications()
    result_df = getattr(networks, name)(applications_df, links_per_task=36)
    assert_matches_sql(result_df, folder, getattr(devices_sql, name.upper()))


def test_barely_connected_density_clusters_match_sql(spark, source):
    rng = random.Random(5)

    def sample_point(km, spread):
        offsets = (rng.uniform(-spread, spread), km + rng.uniform(-spread, spread))
        return tuple(
            base + offset / KM_PER_DEGREE for base, offset in zip((10, 40), offsets)
        )

    points = [
        sample_point(0.31 * cluster, 0.03) for cluster in range(12) for _ in range(60)
    ]
    points += [sample_point(8, 0.8) for _ in range(60)] + [points[0]] * 300
    rows = [
        make_application(f"A{n}", at=point, is_fraud=True)
        for n, point in enumerate(points)
    ]
    folder = source(fact_loan_application=rows)
    clusters_df = hotspots.fraud_density_clusters(spark, folder)
    assert_matches_sql(clusters_df, folder, hotspots_sql.FRAUD_DENSITY_CLUSTERS)


def test_filters_are_pushed_down_through_deduplication(spark, small_sample, capsys):
    assert "EqualTo(is_fraud,true)" in get_query_plan(
        hotspots.emerging_hotspots(spark, small_sample), capsys
    )


def test_fraud_signals_codegen_stays_within_jit_method_size_limit(
    spark, small_sample, capsys
):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        all_plans()["fraud_signals"](spark, small_sample).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= MAX_JIT_METHOD_BYTES


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    paths = scratch.write_through(spark.range(3)).inputFiles()
    assert paths and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in paths
    )


def test_cleanup_deletes_scratch_files_but_not_unmanaged_folders(spark, tmp_path):
    scratch_files = []

    def build():
        intermediate_df = scratch.write_through(spark.range(3))
        scratch_files.extend(intermediate_df.inputFiles())
        return intermediate_df.filter("id > 0")

    assert scratch.materialize_and_clean_up(build).count() == 2
    assert scratch_files and not any(
        files.exists(spark, path) for path in scratch_files
    )
    files.remove_managed_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_app_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))

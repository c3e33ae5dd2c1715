"""Tests for physical plan and checkpoint properties that matter at scale, and for queries on empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest

from dockscout import settings
from dockscout.catalog import get_all_queries
from dockscout.operators.frames import materialize_lookup
from dockscout.operators.trips import TRIP_ENDS
from dockscout.plans import flows, loading, placement, rankings
from dockscout.sources.tables import TABLE_SCHEMAS
from dockscout.storage import CHECKPOINT_SETTING, materialize, get_checkpoint_dir
from tests.helpers import table


def get_explain_output(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "query",
    [
        rankings.busiest_blocks,
        rankings.busiest_blocks_by_end,
        rankings.end_hotspot_maps,
        flows.top_origins,
    ],
)
def test_rankings_scan_and_split_each_line_once_without_python_udfs(
    spark, data_dir, capsys, query
):
    plan = get_explain_output(query(spark, data_dir), capsys)
    assert (
        plan.count("FileScan parquet [line_text") == 1
        and plan.count("split(line_text") == 1
    )
    assert not any(
        slow_op in plan
        for slow_op in (
            "Python",
            "NestedLoop",
            "Cartesian",
            "SortMergeJoin",
            "lambdafunction",
        )
    )


def test_geocoding_avoids_shuffle_and_prunes_columns(spark, data_dir, capsys):
    plan = get_explain_output(placement.geocode_taxi_trips(spark, data_dir), capsys)
    assert "Exchange hashpartitioning" not in plan and "fare_amount" not in plan
    assert plan.count("BroadcastHashJoin") == len(TRIP_ENDS) * 3


@pytest.mark.parametrize(
    "query",
    [rankings.busiest_blocks, placement.geocode_taxi_trips, loading.load_bike_trips],
)
def test_codegen_methods_stay_under_jit_size_limit(
    spark, data_dir, configure, capsys, query
):
    configure("spark.sql.adaptive.enabled", "false")
    query(spark, data_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_lookup_table_is_broadcast_only_within_size_limit(spark, configure, capsys):
    lookup_df = spark.range(10).selectExpr(
        "id", "array(struct(repeat('x', 1000) AS name)) AS names"
    )
    assert "BroadcastHashJoin" in get_explain_output(
        spark.range(5).join(materialize_lookup(lookup_df), "id"), capsys
    )
    configure(settings.BROADCAST_LIMIT, 10_000)
    assert "Broadcast" not in get_explain_output(
        spark.range(5).join(materialize_lookup(lookup_df), "id"), capsys
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) > existing_checkpoints


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        table(spark, name, []).write.parquet(f"{directory}/{name}.parquet")
    return str(directory)


def test_every_query_runs_on_empty_tables(spark, empty_dir):
    with ThreadPoolExecutor(max_workers=4) as pool:
        row_counts = pool.map(
            lambda query: len(query(spark, empty_dir).collect()),
            get_all_queries().values(),
        )
    nonzero_counts = {
        name: count for name, count in zip(get_all_queries(), row_counts) if count
    }
    aggregate_row_counts = {
        "station_usage_totals": 1,
        "block_layer_summary": 1,
        "gravity_model": 2,
    }
    assert nonzero_counts == aggregate_row_counts | {"export_layer_geojson": 2}

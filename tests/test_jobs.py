"""Test the CLI commands end to end, using CSV and GeoJSON files exported from the sample tables."""

import ast
import csv
import json
import math
import shutil
from collections import Counter
from pathlib import Path

import pytest

from dockscout import cli
from dockscout.jobs.layers import read_blocks
from dockscout.plans import (
    candidates_sql,
    demand_sql,
    flows_sql,
    loading_sql,
    placement_sql,
    quality_sql,
    rankings_sql,
    stations_sql,
    upserts_sql,
)
from dockscout.plans.candidates import candidate_map
from dockscout.sinks.geojson import LAYOUTS, write_geojson
from dockscout.sinks.outputs import overwrite_output
from dockscout.streaming import streams_sql
from dockscout.streaming.bursts import stored_bursts
from dockscout.streaming.ingest import read_ingested_trips
from dockscout.streaming.matches import stored_matches
from dockscout.streaming.runtime import get_job_table
from tests import brute_force
from tests.helpers import assert_same_rows, box, frame, layer, ring


@pytest.fixture(scope="module")
def files(duck, tmp_path_factory):
    root = tmp_path_factory.mktemp("deliveries")
    for table, folder_expr in (
        ("taxi_lines", "'taxi'"),
        ("bike_lines", "'bike'"),
        ("saved_lines", "file_kind"),
    ):
        contents_sql = f"SELECT {folder_expr}, file_name, string_agg(line_text || chr(10), '' ORDER BY line_no) FROM {table}"
        for kind, name, text in duck.sql(f"{contents_sql} GROUP BY ALL").fetchall():
            (root / kind).mkdir(exist_ok=True)
            (root / kind / name).write_text(text)
    (root / "downloads").mkdir()
    for name, text in duck.sql(
        "SELECT file_name, file_text FROM layer_files"
    ).fetchall():
        (root / "downloads" / name).write_text(text)
    with open(root / "stations.csv", "w", newline="") as stations_file:
        stations = duck.sql("FROM stations")
        csv.writer(stations_file).writerows([stations.columns, *stations.fetchall()])
    for table in ("blocks", "block_outlines", "boroughs", "neighborhoods"):
        collection = {
            "type": "FeatureCollection",
            "features": read_layer_features(duck, table),
        }
        (root / f"{table}.geojson").write_text(json.dumps(collection, indent=1))
    return root


@pytest.fixture
def run(spark, files, capsys):
    """Return a function that runs a CLI command with the named layer options and returns its JSON report."""
    paths = {
        name: f"{name}.geojson" for name in ("blocks", "boroughs", "neighborhoods")
    }
    paths |= {
        "outlines": "block_outlines.geojson",
        "stations": "stations.csv",
        "served": "served",
    }

    def run_command(*args, using=""):
        cli.main(
            [
                *map(str, args),
                *(f"--{option}={files / paths[option]}" for option in using.split()),
            ]
        )
        return json.loads(capsys.readouterr().out)

    return run_command


def read_layer_features(duck, table):
    props_exprs = {
        "boroughs": "to_json({boroname: boroname})",
        "neighborhoods": "to_json({neighborhood: neighborhood})",
    }
    zones = duck.sql(
        f"SELECT {props_exprs.get(table, 'props')}, geom_type, coordinates FROM {table} ORDER BY zone_pos"
    )
    return [
        {
            "type": "Feature",
            "properties": json.loads(properties),
            "geometry": {
                "type": geom_type,
                "coordinates": (
                    coordinates[0] if geom_type == "Polygon" else coordinates
                ),
            },
        }
        for properties, geom_type, coordinates in zones.fetchall()
    ]


def read_text_output(folder):
    return [
        line
        for part_file in sorted(folder.glob("part-*"))
        for line in part_file.read_text().split("\n")[:-1]
    ]


def read_map_features(folder):
    collection = json.loads(
        "".join(file.read_text() for file in sorted(folder.glob("[!._]*")))
    )
    assert collection["type"] == "FeatureCollection"
    return collection["features"]


def expected_map(duck, table, query):
    features = {
        feature["properties"]["OBJECTID"]: feature
        for feature in read_layer_features(duck, table)
    }
    ordered_ids = duck.sql(
        f"SELECT feature_id, block_id FROM ({query}) ORDER BY 1"
    ).fetchall()
    return [
        features[block_id] | {"id": feature_id} for feature_id, block_id in ordered_ids
    ]


def read_ranking_output(folder):
    rankings = map(ast.literal_eval, read_text_output(folder))
    return [
        (group, rank, *pair)
        for group, pairs in rankings
        for rank, pair in enumerate(pairs, start=1)
    ]


def assert_table_equals(spark, folder, expected):
    assert_same_rows(
        spark.read.parquet(str(folder)).select(*expected.columns), expected.fetchall()
    )


@pytest.mark.parametrize(
    "command", ["busiest-blocks", "end-hotspot-maps", "top-origins", "candidate-sites"]
)
def test_missing_arguments_exit_with_usage_error(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "only-one-path"])
    assert exc_info.value.code == 2 and "usage:" in capsys.readouterr().err


def test_candidate_sites_overwrites_existing_map(run, files, duck, tmp_path):
    (tmp_path / "candidates").mkdir()
    (tmp_path / "candidates" / "map-00007.geojson").write_text("left by an earlier run")
    (tmp_path / "notes.txt").write_text("not the job's")
    report = run(
        "candidate-sites",
        *(files / "taxi").iterdir(),
        tmp_path,
        using="stations blocks outlines boroughs",
    )
    expected = expected_map(duck, "block_outlines", candidates_sql.CANDIDATE_SITES)
    assert (read_map_features(tmp_path / "candidates"), report["candidates"]) == (
        expected,
        len(expected),
    )
    assert (tmp_path / "notes.txt").exists()


def test_candidate_map_from_saved(run, files, duck, tmp_path):
    report = run(
        "candidate-map-from-saved", files / "ranking", tmp_path, using="served outlines"
    )
    expected = expected_map(
        duck, "block_outlines", candidates_sql.CANDIDATE_MAP_FROM_SAVED
    )
    assert read_map_features(tmp_path / "candidates") == expected and report[
        "entries_left"
    ] >= len(expected)


def test_candidate_map_query_returns_expected_features(spark, data_dir, duck):
    features = [
        json.loads(row.feature)
        for row in sorted(candidate_map(spark, data_dir).collect())
    ]
    assert features == expected_map(
        duck, "block_outlines", candidates_sql.CANDIDATE_SITES
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_large_and_empty_maps_round_trip_in_every_layout(
    spark, configure, tmp_path, layout
):
    def read_feature_ids():
        features = (
            map(json.loads, read_text_output(tmp_path))
            if layout == "lines"
            else read_map_features(tmp_path)
        )
        return [feature["id"] for feature in features]

    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    features_df = layer(spark, [[[box(0, 0, 1, 1)]]]).selectExpr(
        "*", "explode(sequence(24999L, 0)) AS feature_id"
    )
    assert len(write_geojson(features_df, str(tmp_path), layout)) == (
        1 if layout == "document" else 8
    )
    assert read_feature_ids() == list(range(25_000))
    write_geojson(features_df.limit(0), str(tmp_path), layout)
    assert read_feature_ids() == []


def test_hulls_buffers_and_spatial_join_on_custom_layer(spark, run, tmp_path):
    concave_polygon = {
        "type": "Polygon",
        "coordinates": [ring((0, 0), (4, 0), (4, 4), (2, 1), (0, 4))],
    }
    zones_path = tmp_path / "parks.geojson"
    zones_path.write_text(
        json.dumps(
            {
                "features": [
                    {"properties": {"name": "Notch"}, "geometry": concave_polygon}
                ]
            }
        )
    )
    run("zone-hulls", zones_path, tmp_path)
    run("buffer-zones", tmp_path / "hulls.geojsonl", tmp_path, "--distance=0.5")
    [hull], [buffered] = (
        map(json.loads, read_text_output(tmp_path / f"{name}.geojsonl"))
        for name in ("hulls", "buffers")
    )
    assert brute_force.area([hull["geometry"]["coordinates"]]) == 16 and buffered[
        "properties"
    ] == {"name": "Notch"}
    assert brute_force.area([buffered["geometry"]["coordinates"]]) == pytest.approx(
        24 + math.pi / 4, rel=1e-3
    )

    frame(
        spark, "longitude double, latitude double", [(1.0, 1.0), (2.0, 3.0)]
    ).write.parquet(f"{tmp_path}/trees")
    run("points-within-zones", tmp_path / "trees", zones_path, tmp_path)
    joined_df = spark.read.parquet(f"{tmp_path}/points").selectExpr(
        "longitude", "get_json_object(props, '$.name')"
    )
    assert_same_rows(joined_df, [(1.0, "Notch"), (2.0, None)])


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "thesis.tex").write_text("not an output")
    with pytest.raises(FileExistsError, match="thesis.tex"):
        overwrite_output(spark.range(1), str(tmp_path))


def test_busiest_blocks_are_saved_compacted_and_reloaded(
    spark, run, files, duck, tmp_path
):
    run("busiest-blocks", files / "taxi" / "*.csv", tmp_path, using="blocks boroughs")
    expected = duck.sql(rankings_sql.BUSIEST_BLOCKS)
    assert_same_rows(read_ranking_output(tmp_path / "ranking"), expected.fetchall())
    assert len(list((tmp_path / "compact").glob("part-*"))) == 1
    run("load-saved-rankings", tmp_path / "compact", tmp_path)
    assert_table_equals(
        spark,
        tmp_path / "rankings",
        expected.project("* REPLACE (replace(borough, ' ', '') AS borough)"),
    )


def test_monthly_ranking_files_resume(run, files, duck, tmp_path):
    saved_dir = tmp_path / "saved"
    compact_dir = tmp_path / "compact"
    initial_report = run(
        "monthly-ranking-files",
        files / "taxi" / "*2013*",
        saved_dir,
        compact_dir,
        using="blocks boroughs",
    )
    resumed_report = run(
        "monthly-ranking-files",
        files / "taxi",
        saved_dir,
        compact_dir,
        "--resume",
        using="blocks boroughs",
    )
    assert max(initial_report["months"]) < min(resumed_report["months"])
    monthly_sql = f"SELECT file_month, list(saved_line), list(compact_line) FROM ({rankings_sql.MONTHLY_RANKING_FILES})"
    for month, saved_lines, compact_lines in duck.sql(
        f"{monthly_sql} GROUP BY 1"
    ).fetchall():
        assert sorted(read_text_output(saved_dir / f"file_month={month}")) == sorted(
            saved_lines
        )
        [single_file] = (compact_dir / f"file_month={month}").glob("part-*")
        assert single_file.read_text().splitlines() == sorted(compact_lines)


def test_rankings_and_maps_by_trip_end(run, files, duck, tmp_path):
    run("busiest-blocks-by-end", files / "taxi", tmp_path, using="blocks boroughs")
    run("end-hotspot-maps", files / "taxi", tmp_path, using="blocks boroughs")
    for trip_end in ("dropoff", "pickup"):
        ranking_sql = f"SELECT * EXCLUDE trip_end FROM ({rankings_sql.BUSIEST_BLOCKS_BY_END}) WHERE trip_end = '{trip_end}'"
        assert_same_rows(
            read_ranking_output(tmp_path / f"{trip_end}_ranking"),
            duck.sql(ranking_sql).fetchall(),
        )
        hotspots_sql = (
            f"FROM ({rankings_sql.END_HOTSPOT_MAPS}) WHERE trip_end = '{trip_end}'"
        )
        assert read_map_features(tmp_path / f"{trip_end}_map") == expected_map(
            duck, "blocks", hotspots_sql
        )
    expected_hotspots = duck.sql(
        f"SELECT (block_id, borough), trips {hotspots_sql} ORDER BY feature_id"
    ).fetchall()
    assert (
        list(map(ast.literal_eval, read_text_output(tmp_path / "pickup_hotspots")))
        == expected_hotspots
    )


def test_top_origins(run, files, duck, tmp_path):
    run("top-origins", files / "taxi", tmp_path, using="neighborhoods")
    assert_same_rows(
        read_ranking_output(tmp_path / "origins"),
        duck.sql(flows_sql.TOP_ORIGINS).fetchall(),
    )


def test_bike_flows_and_station_usage(spark, run, files, duck, tmp_path):
    run("bike-neighborhood-flows", files / "bike", tmp_path, using="neighborhoods")
    assert_table_equals(
        spark, tmp_path / "flows", duck.sql(flows_sql.BIKE_NEIGHBORHOOD_FLOWS)
    )
    totals = run("station-usage", files / "bike", tmp_path)
    assert_table_equals(spark, tmp_path / "usage", duck.sql(stations_sql.STATION_USAGE))
    assert [tuple(totals.values())] == duck.sql(
        stations_sql.STATION_USAGE_TOTALS
    ).fetchall()


def test_station_blocks(spark, run, files, duck, tmp_path):
    run("station-blocks", files / "stations.csv", tmp_path, using="outlines")
    assert_table_equals(
        spark, tmp_path / "stations", duck.sql(candidates_sql.STATION_BLOCKS)
    )
    assert_same_rows(
        zip(map(int, read_text_output(tmp_path / "served"))),
        duck.sql(candidates_sql.SERVED_BLOCKS).fetchall(),
    )


def test_merge_bike_months_is_idempotent(run, files, duck, tmp_path):
    for _ in range(2):
        report = run("merge-bike-months", files / "bike", tmp_path)
    expected = duck.sql(
        f"SELECT line_text FROM ({loading_sql.MERGE_BIKE_MONTHS}) ORDER BY merged_no"
    ).fetchall()
    assert read_text_output(tmp_path / "merged") == [line for (line,) in expected]
    assert report == {"files_merged": len(list((files / "bike").iterdir()))}


def test_reloading_month_overwrites_only_its_partition(
    spark, run, files, duck, tmp_path
):
    report = run("load-taxi-trips", files / "taxi", tmp_path)
    assert_table_equals(
        spark, tmp_path / "trips", duck.sql(loading_sql.LOAD_TAXI_TRIPS)
    )
    malformed_count = duck.sql(
        f"SELECT sum(n_malformed) FROM ({quality_sql.TAXI_FILE_AUDIT})"
    )
    assert [(report["quarantined"],)] == malformed_count.fetchall()

    month = spark.read.parquet(f"{tmp_path}/quarantine").first().file_month
    corrected_file = tmp_path / f"corrected_{month}.csv"
    corrected_file.write_text("KAB,,,1,0.5,1,2,,,3,4\n")
    assert run("load-taxi-trips", corrected_file, tmp_path) == {
        "months": [month],
        "quarantined": 0,
    }
    count_expr = f"if(file_month = '{month}', 1, count(*))"
    counts_sql = f"SELECT file_month, {count_expr} FROM ({loading_sql.LOAD_TAXI_TRIPS}) GROUP BY 1"
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/trips").groupBy("file_month").count(),
        duck.sql(counts_sql).fetchall(),
    )


def test_bike_ranking_and_zone_loads_quarantine_malformed_input(
    spark, run, files, duck, tmp_path
):
    run("load-bike-trips", files / "bike", tmp_path / "bike")
    assert_table_equals(
        spark, tmp_path / "bike" / "trips", duck.sql(loading_sql.LOAD_BIKE_TRIPS)
    )
    run("load-saved-rankings", files / "ranking", tmp_path / "saved")
    assert_table_equals(
        spark,
        tmp_path / "saved" / "rankings",
        duck.sql(loading_sql.LOAD_SAVED_RANKINGS),
    )
    assert (
        run("load-zone-layers", files / "downloads", tmp_path / "layers")["quarantined"]
        > 0
    )
    zones_df = spark.read.parquet(f"{tmp_path}/layers/zones").where(
        "objectid IS NOT NULL"
    )
    assert {len(json.loads(zone.props)) for zone in zones_df.collect()} == {18}


def test_block_layer_summary_writes_shapes(run, files, tmp_path):
    report = run("block-layer-summary", files / "blocks.geojson", tmp_path)
    areas = Counter()
    for feature in read_map_features(tmp_path / "shapes"):
        areas[feature["properties"]["shape"]] += brute_force.area(
            [feature["geometry"]["coordinates"]]
        )
    assert areas == pytest.approx(
        {name: report[f"{name}_area"] for name in ("hull_union", "layer_hull")}
    )


def test_activity_map_can_be_read_as_layer(spark, run, data_dir, duck, tmp_path):
    run("block-activity-map", data_dir, tmp_path)
    expected = duck.sql(
        f"SELECT * EXCLUDE geoid FROM ({demand_sql.BLOCK_ACTIVITY_MAP})"
    )
    properties = [
        json.loads(line)["properties"]
        for line in read_text_output(tmp_path / "activity.geojsonl")
    ]
    assert_same_rows(
        [[props[name] for name in expected.columns] for props in properties],
        expected.fetchall(),
    )
    blocks_df = read_blocks(spark, f"{tmp_path}/activity.geojsonl").select(
        "objectid", "geoid", "coordinates"
    )
    assert_same_rows(
        blocks_df,
        duck.sql("SELECT objectid, geoid, coordinates FROM blocks").fetchall(),
    )


def test_table_jobs(spark, run, data_dir, duck, tmp_path):
    run("geocode-taxi-trips", data_dir, tmp_path)
    assert_table_equals(
        spark, tmp_path / "geocoded", duck.sql(placement_sql.GEOCODE_TAXI_TRIPS)
    )
    run("query", "taxi_quality_report", data_dir, "--out", tmp_path)
    assert_table_equals(
        spark,
        tmp_path / "taxi_quality_report",
        duck.sql(quality_sql.TAXI_QUALITY_REPORT),
    )
    run("unserved-candidates", data_dir, tmp_path)
    fields = ("OBJECTID", "times_ranked", "best_rank", "trip_ends")
    actual = [
        [feature["properties"][name] for name in fields]
        for feature in read_map_features(tmp_path / "unserved")
    ]
    assert_same_rows(actual, duck.sql(candidates_sql.UNSERVED_CANDIDATES).fetchall())


def test_incremental_jobs_process_only_new_data(run, data_dir, tmp_path):
    assert run("approx-distinct-bikes", data_dir, tmp_path, "--per-commit=24")["months"]
    assert run("approx-distinct-bikes", data_dir, tmp_path) == {"months": []}
    rides_glob = Path(data_dir) / "bike_trips.parquet*"
    assert run("stream-bike-positions", rides_glob, tmp_path) == {"batches": [0]}
    assert run("stream-bike-positions", rides_glob, tmp_path) == {"batches": []}


@pytest.mark.parametrize(
    ("job", "feeds", "layers"),
    [
        ("stream_candidate_sites", "taxi", "stations blocks boroughs"),
        ("stream_daily_demand", "taxi", "boroughs"),
        ("stream_sliding_flows", "bike", "neighborhoods"),
        ("stream_pickup_bursts", "taxi", "blocks"),
        ("stream_taxi_bike_matches", "taxi bike", "neighborhoods"),
    ],
)
def test_streaming_jobs_write_expected_results(
    spark, run, data_dir, duck, tmp_path, job, feeds, layers
):
    input_paths = [f"{data_dir}/{feed}_trips.parquet*" for feed in feeds.split()]
    run(job.replace("_", "-"), *input_paths, tmp_path, using=layers)
    read_results = {
        "stream_pickup_bursts": stored_bursts,
        "stream_taxi_bike_matches": stored_matches,
    }.get(job)
    result_df = (
        read_results(spark, str(tmp_path))
        if read_results
        else get_job_table(spark, str(tmp_path)).read()
    )
    assert_same_rows(result_df, duck.sql(getattr(streams_sql, job.upper())).fetchall())


@pytest.mark.parametrize(
    "job", ["upsert_taxi_corrections", "monthly_block_counts_upsert"]
)
def test_upserted_tables_can_be_exported(spark, run, data_dir, duck, tmp_path, job):
    run(job.replace("_", "-"), data_dir, tmp_path, "--per-commit=12")
    months = duck.sql(
        "SELECT DISTINCT file_month FROM taxi_trips ORDER BY 1"
    ).fetchall()
    assert run("export-table", tmp_path, tmp_path) == {
        "progress": [month for (month,) in months]
    }
    assert_table_equals(
        spark, tmp_path / "export", duck.sql(getattr(upserts_sql, job.upper()))
    )


def test_training_job_saves_model_and_reports_error_metrics(run, data_dir, tmp_path):
    report = run("cycling-time-model", data_dir, tmp_path)
    assert report["mean_log_error"] < report["error_of_training_median"]
    assert (tmp_path / "model" / "metadata").is_dir() and (
        tmp_path / "scores" / "_SUCCESS"
    ).exists()


def test_ingest_recovers_from_failure_between_trip_and_quarantine_writes(
    spark, run, files, duck, tmp_path
):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "out"
    shutil.copytree(
        files / "taxi", landing_dir, ignore=shutil.ignore_patterns("*2014*")
    )
    output_dir.mkdir()
    (output_dir / "quarantine").write_text(
        "a file in the way, so that only the trips get written"
    )
    with pytest.raises(Exception, match="quarantine"):
        run("stream-taxi-ingest", landing_dir, output_dir, using="blocks boroughs")
    (output_dir / "quarantine").unlink()
    for late_file in (files / "taxi").glob("*2014*"):
        shutil.copy(late_file, landing_dir)

    assert run(
        "stream-taxi-ingest", landing_dir, output_dir, using="blocks boroughs"
    ) == {"batches": [0, 1]}
    assert_same_rows(
        read_ingested_trips(spark, str(output_dir)),
        duck.sql(streams_sql.STREAM_TAXI_INGEST).fetchall(),
    )
    malformed_count = duck.sql(
        f"SELECT sum(n_malformed) FROM ({quality_sql.TAXI_FILE_AUDIT})"
    )
    assert [
        (spark.read.parquet(f"{output_dir}/quarantine").count(),)
    ] == malformed_count.fetchall()

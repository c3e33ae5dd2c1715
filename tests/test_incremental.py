"""Test upserts and streaming jobs on small batches: late data, duplicates and crash recovery."""

import itertools
import os
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dockscout.operators.geocoding import CityLayers
from dockscout.plans import estimates, upserts
from dockscout.sinks.merged_table import MAX_LAYERS, MergedTable, upsert_by
from dockscout.sources.tables import read_table, get_table_path
from dockscout.storage import Folder
from dockscout.streaming import boards, bursts, ingest, matches
from dockscout.streaming.runtime import get_job_table, read_table_stream
from tests.helpers import at, box, frame, layer, make_ride, sorted_rows, table, trip

HERE, THERE = (1.5, 1.5), (2.5, 1.5)
DEFAULT_RIDE_COORDINATES = {
    "start_longitude": 1.5,
    "start_latitude": 1.5,
    "end_longitude": 1.5,
    "end_latitude": 1.5,
}


@pytest.fixture(scope="module")
def blocks(spark):
    return layer(spark, [[[box(1, 1, 2, 2)]], [[box(2, 1, 3, 2)]]])


@pytest.fixture(scope="module")
def boroughs(spark):
    return layer(spark, [[[box(1, 1, 3, 2)]]], "boroughs", boroname=["Bronx"])


@pytest.fixture(scope="module")
def neighborhoods(spark):
    return layer(spark, [[[box(1, 1, 3, 2)]]], "neighborhoods", neighborhood=["Docks"])


@pytest.fixture(params=["before the commit", "after the commit"])
def stopped(request):
    """Return a context manager that simulates a crash just before or after the first table commit."""

    @contextmanager
    def crash_on_commit():
        original_create_text = Folder.create_text

        def failing_create_text(folder, name, text):
            if request.param == "after the commit":
                original_create_text(folder, name, text)
            raise OSError("power cut")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(Folder, "create_text", failing_create_text)
            yield

    return crash_on_commit


class LandingFolder:
    """A landing directory that receives Parquet batches and can be read as a stream."""

    def __init__(self, spark, folder, name):
        (folder / name).mkdir()
        self.spark = spark
        self.path = str(folder / name)
        self.name = name

    def deliver(self, *rows):
        table(self.spark, self.name, rows).coalesce(1).write.mode("append").parquet(
            self.path
        )

    def stream(self):
        return read_table_stream(self.spark, self.path, self.name, files_per_batch=1)


def read_last_commit(spark, table_dir):
    """Read the rows written by the table's latest commit."""
    return spark.read.parquet(str(max(table_dir.glob("data/*"))))


def test_upserts_write_deltas_and_compaction_skips_base_layer(spark, tmp_path):
    target_table = MergedTable(spark, str(tmp_path), key=["id"])
    expected = dict.fromkeys(range(20_000), 0)
    target_table.upsert(
        frame(spark, "id long, value int", expected.items()), progress=0
    )
    for step in range(1, MAX_LAYERS + 2):
        changes = {None: step, step: step, step + 1: -step}
        target_table.upsert(frame(spark, "id long, value int", changes.items()), step)
        expected |= changes
        assert read_last_commit(spark, tmp_path).count() == (
            MAX_LAYERS + 2 if step == MAX_LAYERS else 3
        )
    current_df = MergedTable(spark, str(tmp_path)).read()
    assert (
        sorted_rows(current_df) == sorted_rows(expected.items())
        and len(current_df.inputFiles()) == 3
    )


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    target_table = MergedTable(spark, str(tmp_path), part_by="key DIV 10")
    target_table.merge(
        frame(spark, "key int, value string", [(1, "a"), (11, "b"), (None, "c")]),
        upsert_by("key"),
        1,
    )
    target_table.merge(
        frame(spark, "key int, value string", [(11, "B"), (12, "D")]),
        upsert_by("key"),
        2,
    )
    assert (sorted_rows(target_table.read()), target_table.progress) == (
        [(1, "a"), (11, "B"), (12, "D"), (None, "c")],
        2,
    )
    assert [
        folder.rsplit("/", 1)[1] for folder in target_table.superseded_folders()
    ] == ["part=1"]


def test_writer_deletes_only_its_own_superseded_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("dockscout.sinks.merged_table.GRACE_COMMITS", 1)
    MergedTable(spark, str(tmp_path)).replace(spark.range(1), progress=1)
    writer = MergedTable(spark, str(tmp_path))
    for size in (2, 3, 4):
        writer.replace(spark.range(size), progress=size)
    assert sorted(
        int(partition_dir.parent.name[:9])
        for partition_dir in tmp_path.glob("data/*/part=all")
    ) == [1, 3, 4]
    assert writer.read().count() == 4


def test_corrections_take_precedence_regardless_of_batch_order(spark, tmp_path):
    original = trip(1, HERE, (None, None), time="2014-01-05", total_amount=9.0)
    corrected = original | {"trip_id": 8, "file_month": "2014-03", "total_amount": None}
    batches = [
        [original, original],
        [trip(2, HERE, month="2014-02", total_amount=4.0)],
        [corrected],
    ]
    for i, ordered_batches in enumerate([batches, batches[::-1]]):
        for batch in [*ordered_batches, ordered_batches[0]]:
            records_df = upserts.update_trip_records(
                table(spark, "taxi_trips", batch), f"{tmp_path}/{i}"
            )
        current_df = records_df.select(
            "trip_id", "first_trip_id", "n_versions", "file_month", "total_amount"
        )
        assert sorted_rows(current_df) == [
            (2, 2, 1, "2014-02", 4.0),
            (8, 1, 2, "2014-03", None),
        ]


def test_late_correction_writes_one_row(spark, tmp_path):
    january_trips = [trip(day, HERE, time=f"2014-01-{day:02d}") for day in range(1, 32)]
    for batch in (
        january_trips,
        [*january_trips, january_trips[4] | {"trip_id": 99, "file_month": "2014-06"}],
    ):
        records_df = upserts.update_trip_records(
            table(spark, "taxi_trips", batch), str(tmp_path)
        )
    assert sorted_rows(
        read_last_commit(spark, tmp_path).select(
            "trip_id", "first_trip_id", "n_versions"
        )
    ) == [(99, 5, 2)]
    assert records_df.count() == 31


@pytest.mark.parametrize(
    "kept", ["trip records", "block counts", "station registry", "bike sketches"]
)
def test_incremental_load_of_month_matches_full_load(
    spark, tmp_path, blocks, boroughs, kept
):
    trips = [
        trip(i, HERE, (HERE, THERE)[i % 2], time="2014-01-05", total_amount=float(i))
        for i in range(6)
    ]
    rides = [
        make_ride(
            i,
            i % 4,
            time="2014-01-05",
            bike_id=i,
            start_station_name=str(i),
            **DEFAULT_RIDE_COORDINATES,
        )
        for i in range(6)
    ]
    table_name, rows = (
        ("taxi_trips", trips)
        if kept in ("trip records", "block counts")
        else ("bike_trips", rides)
    )
    layers = CityLayers.build(blocks, boroughs) if kept == "block counts" else None
    update_table = {
        "trip records": upserts.update_trip_records,
        "block counts": lambda trips_df, folder: upserts.update_block_counts(
            trips_df, layers, folder
        ),
        "station registry": partial(
            upserts.update_station_registry, table(spark, "stations", [])
        ),
        "bike sketches": lambda rides_df, folder: estimates.estimate_bikes_per_year(
            estimates.update_bike_sketches(rides_df, folder)
        ),
    }[kept]

    first_batch = rows[:2]
    second_batch = rows[2:4] + rows[3:4]
    full_month = rows + rows[3:4] + rows[:1]
    for batch in (
        first_batch,
        second_batch,
        first_batch,
        full_month,
        full_month,
        second_batch,
    ):
        incremental_df = update_table(
            table(spark, table_name, batch), f"{tmp_path}/parts"
        )
    assert sorted_rows(incremental_df) == sorted_rows(
        update_table(table(spark, table_name, full_month), f"{tmp_path}/whole")
    )
    assert len(MergedTable(spark, f"{tmp_path}/parts").progress["2014-01"]) == 3


class RideFiles:
    """A landing directory of ride files and an incremental table of their monthly ride counts."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = str(folder)
        self.landing = Path(get_table_path(folder, "bike_trips"))
        self.landing.mkdir()

    def write(self, name, *ride_ids):
        """Write a Parquet file with one ride per ID, using the ID's tens digit as the month."""
        rides = [
            make_ride(ride_id, 1, bike_id=ride_id, month=f"2014-0{ride_id // 10}")
            for ride_id in ride_ids
        ]
        pq.write_table(
            table(self.spark, "bike_trips", rides).toArrow(), self.landing / name
        )

    def ruin(self, name):
        """Corrupt a file, preserving its size and timestamps, so that any attempt to reread it fails."""
        original_stat = (self.landing / name).stat()
        (self.landing / name).write_bytes(bytes(original_stat.st_size))
        os.utime(
            self.landing / name,
            ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns),
        )

    def count(self, by_file=True):
        rides_df = read_table(self.spark, self.folder, "bike_trips")
        landing_dir = str(self.landing) if by_file else None
        sketches_df = estimates.update_bike_sketches(
            rides_df, f"{self.folder}/table", 2, landing_dir
        )
        return [
            count for _, count in sorted_rows(sketches_df.select("file_month", "rides"))
        ]


def test_processed_files_are_not_reread_and_cross_file_duplicates_count_twice(
    spark, tmp_path
):
    files = RideFiles(spark, tmp_path)
    files.write("first file+.parquet", 11, 12, 21)
    assert files.count() == [2, 1]
    files.ruin("first file+.parquet")
    files.write("second.parquet", 12, 13)
    assert files.count() == [4, 1]
    files.ruin("second.parquet")
    assert files.count() == [4, 1]


def test_extended_or_renamed_files_add_only_new_rows(spark, tmp_path):
    files = RideFiles(spark, tmp_path)
    files.write("a.parquet", 11, 12)
    assert files.count(by_file=False) == [2]
    files.write("b.parquet", 13)
    assert files.count() == [3]
    files.write("b.parquet", 12, 13, 14)
    assert files.count() == [5]
    (files.landing / "a.parquet").rename(files.landing / "c.parquet")
    assert files.count() == [5]


def test_multi_month_file_resumes_after_crash(spark, tmp_path, monkeypatch):
    files = RideFiles(spark, tmp_path)
    original_merge = MergedTable.merge

    def merge_then_fail(*args):
        original_merge(*args)
        raise OSError("power cut")

    files.write("a.parquet", 11, 21, 31)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(MergedTable, "merge", merge_then_fail)
        files.count()
    files.write("b.parquet", 22)
    assert files.count() == [1, 2, 1]


def test_block_counts_resume_after_crash_and_include_late_rows(
    spark, tmp_path, blocks, boroughs, stopped
):
    rows = [
        trip(1, HERE, time="2014-01-31 23:59"),
        trip(2, HERE, THERE, time="2014-01-02", month="2014-04"),
    ]
    trips_df = table(spark, "taxi_trips", rows)
    layers = CityLayers.build(blocks, boroughs)
    with stopped():
        upserts.update_block_counts(trips_df, layers, str(tmp_path), per_commit=1)
    counts_df = upserts.update_block_counts(
        trips_df, layers, str(tmp_path), per_commit=1
    )
    assert sorted_rows(counts_df) == [
        ("2014-01", "Bronx", 1, 2, 1, "2014-04"),
        ("2014-01", "Bronx", 2, 0, 1, "2014-04"),
    ]


def test_late_station_record_does_not_overwrite_newer_record(spark, tmp_path):
    listed_stations = [
        {"station_id": station_id, "station_name": name}
        for station_id, name in ((1, "Old"), (2, None), (2, "b"), (2, "Z"))
    ]
    rides = [
        make_ride(
            1,
            1,
            time="2014-01-09",
            start_station_name="New",
            **DEFAULT_RIDE_COORDINATES,
        ),
        make_ride(
            2,
            1,
            time="2014-01-02",
            month="2014-02",
            start_station_name="Late",
            **DEFAULT_RIDE_COORDINATES,
        ),
        make_ride(
            3,
            3,
            3,
            "2014-01-02",
            start_station_name="Z",
            end_station_name="A",
            **DEFAULT_RIDE_COORDINATES,
        )
        | {"stop_time": at("2014-01-02")},
    ]
    stations = table(spark, "stations", listed_stations)
    rides = table(spark, "bike_trips", rides)
    registry_df = upserts.update_station_registry(
        stations, rides, str(tmp_path), per_commit=1
    )
    names_df = registry_df.select("station_id", "station_name", "listed")
    assert sorted_rows(names_df) == [(1, "New", True), (2, "Z", True), (3, "A", False)]


def test_candidate_board_counts_replayed_batch_once(
    spark, tmp_path, blocks, boroughs, stopped
):
    landing = LandingFolder(spark, tmp_path, "taxi_trips")
    layers = CityLayers.build(blocks, boroughs)
    stations_df = table(
        spark, "stations", [{"station_id": 1, "longitude": 2.5, "latitude": 1.5}]
    )

    def run_job():
        boards.start_candidate_board(
            landing.stream(), stations_df, layers, f"{tmp_path}/job"
        ).awaitTermination()
        return sorted_rows(get_job_table(spark, f"{tmp_path}/job").read())

    landing.deliver(trip(1, HERE, THERE))
    assert run_job() == [("Bronx", 1, 1, 1)]
    landing.deliver(trip(2, HERE))
    with stopped():
        run_job()
    landing.deliver(trip(3, HERE))
    assert run_job() == [("Bronx", 1, 1, 5)]


def test_daily_demand_deduplicates_and_quarantines_late_trips(
    spark, tmp_path, boroughs, stopped
):
    landing = LandingFolder(spark, tmp_path, "taxi_trips")
    on_time_trip = trip(1, HERE, time="2014-01-31", month="2014-02")

    def run_job():
        boards.start_daily_demand(
            landing.stream(), boroughs, f"{tmp_path}/job"
        ).awaitTermination()

    landing.deliver(on_time_trip, trip(2, HERE, time="2014-01-31", month="2014-03"))
    with stopped():
        run_job()
    landing.deliver(on_time_trip, trip(3, HERE, miles=None, time="2014-01-31"))
    run_job()
    assert sorted_rows(get_job_table(spark, f"{tmp_path}/job").read()) == [
        (at("2014-01-31").date(), "Bronx", 2, 1, 1)
    ]
    assert sorted_rows(
        spark.read.parquet(f"{tmp_path}/job/too_late").select("trip_id")
    ) == [(2,)]


def test_running_query_updates_monday_aligned_sliding_windows(
    spark, tmp_path, neighborhoods
):
    landing = LandingFolder(spark, tmp_path, "bike_trips")
    query = boards.start_sliding_flows(
        landing.stream(), neighborhoods, f"{tmp_path}/job", every="100 milliseconds"
    )
    try:
        for time in ("2014-03-31 00:00", "2014-03-30 23:59:59"):
            landing.deliver(make_ride(1, time=time, **DEFAULT_RIDE_COORDINATES))
            query.processAllAvailable()
    finally:
        query.stop()
    windows_df = (
        get_job_table(spark, f"{tmp_path}/job")
        .read()
        .selectExpr("day(window_start)", "rides")
    )
    assert sorted_rows(windows_df) == [(3, 1), (10, 2), (17, 2), (24, 2), (31, 1)]


def test_ingest_accepts_files_with_old_mtime_and_no_month_in_name(
    spark, tmp_path, blocks, boroughs
):
    landing_dir = tmp_path / "landing"
    layers = CityLayers.build(blocks, boroughs)
    landing_dir.mkdir()
    for name, file_times in (("2014-01.csv", None), ("found in a drawer.csv", (0, 0))):
        (landing_dir / name).write_text("vendor_id\nKAB,,,1,0.5,1.5,1.5,,,2.5,1.5\n")
        os.utime(landing_dir / name, file_times)
        ingest.start_ingest(
            ingest.read_text_stream(spark, str(landing_dir)), layers, f"{tmp_path}/job"
        ).awaitTermination()
    ingested_df = ingest.read_ingested_trips(spark, f"{tmp_path}/job").select(
        "file_name", "line_no", "file_month"
    )
    assert sorted_rows(ingested_df) == [
        ("2014-01.csv", 2, "2014-01"),
        ("found in a drawer.csv", 2, ingest.UNKNOWN_MONTH),
    ]


def test_late_pickup_merges_bursts_across_month_boundary(
    spark, tmp_path, blocks, stopped
):
    landing = LandingFolder(spark, tmp_path, "taxi_trips")
    trip_ids = itertools.count()

    def write_pickups(*times):
        landing.deliver(
            *(trip(next(trip_ids), HERE, time=f"2014-{time}") for time in times)
        )

    def run_job():
        bursts.start_pickup_bursts(
            landing.stream(), blocks, f"{tmp_path}/job"
        ).awaitTermination()
        return sorted_rows(bursts.stored_bursts(spark, f"{tmp_path}/job"))

    write_pickups(
        "01-31 23:30",
        "01-31 23:40",
        "01-31 23:40",
        "02-01 00:05",
        "02-01 00:20",
        "05-05 12:00",
    )
    assert run_job() == [(1, at("2014-01-31 23:30"), at("2014-01-31 23:40"), 3)]
    write_pickups("01-31 23:52")
    with stopped():
        run_job()
    assert run_job() == [(1, at("2014-01-31 23:30"), at("2014-02-01 00:05"), 5)]


def test_late_ride_does_not_overwrite_newer_position(spark, tmp_path, stopped):
    landing = LandingFolder(spark, tmp_path, "bike_trips")
    latest_ride = make_ride(1, 4, None, "2014-01-09", bike_id=7)

    def run_job():
        boards.start_bike_positions(
            landing.stream(), f"{tmp_path}/job"
        ).awaitTermination()

    landing.deliver(latest_ride, make_ride(5, 4, 6, "2014-01-03", bike_id=8))
    with stopped():
        run_job()
    landing.deliver(
        latest_ride, make_ride(2, 3, 4, "2014-01-02", bike_id=7, trip_duration=60)
    )
    run_job()
    updated_row = (7, 1, at("2014-01-09"), None, 2, 60)
    unchanged_row = (8, 5, at("2014-01-03"), 6, 1, 0)
    assert sorted_rows(get_job_table(spark, f"{tmp_path}/job").read()) == [
        updated_row,
        unchanged_row,
    ]
    assert sorted_rows(
        read_last_commit(spark, tmp_path / "job" / "table").drop("part")
    ) == [updated_row]


def test_late_rides_update_matches_across_midnight(
    spark, tmp_path, neighborhoods, stopped
):
    taxi_landing = LandingFolder(spark, tmp_path, "taxi_trips")
    bike_landing = LandingFolder(spark, tmp_path, "bike_trips")

    def run_job():
        matches.start_matching(
            taxi_landing.stream(),
            bike_landing.stream(),
            neighborhoods,
            f"{tmp_path}/job",
        ).awaitTermination()
        return sorted_rows(matches.stored_matches(spark, f"{tmp_path}/job"))

    taxi_landing.deliver(
        *[trip(1, HERE, time="2014-01-31 23:50")] * 2, trip(2, HERE, time="2014-01-10")
    )
    assert run_job() == [(1, "Docks", 0, None), (2, "Docks", 0, None)]
    start_times = {
        3: "2014-02-01 00:20:01",
        4: "2014-02-01 00:20",
        5: "2014-01-31 23:20",
    }
    bike_landing.deliver(
        *(
            make_ride(ride_id, time=time, **DEFAULT_RIDE_COORDINATES)
            for ride_id, time in start_times.items()
        )
    )
    with stopped():
        run_job()
    bike_landing.deliver(make_ride(4, time=start_times[4], **DEFAULT_RIDE_COORDINATES))
    assert run_job() == [(1, "Docks", 2, 4), (2, "Docks", 0, None)]
    rewritten_df = read_last_commit(spark, tmp_path / "job" / "table").select(
        "is_ride", "id"
    )
    assert sorted_rows(rewritten_df) == [(False, 1), (True, 4), (True, 4)]

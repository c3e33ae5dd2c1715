"""Tests for parsing raw text sources. All lines and files are synthetic, and many are intentionally malformed."""

import csv
import json

import pytest
from pyspark.sql import functions as F

from dockscout.functions import text
from dockscout.plans.common_sql import TAXI_FIELDS
from dockscout.plans.loading import ZONE_PROPERTIES, merge_csv_lines
from dockscout.plans.loading_sql import IS_MALFORMED
from dockscout.sources import bike, geojson, maps, saved, taxi
from dockscout.sources.lines import list_files_by_month, read_lines
from dockscout.sources.tables import read_table
from tests.helpers import also_on_odd_city, at, box, frame, lines, sorted_rows, table

TRIP_LINE_TEMPLATE = "KAB,2014-03-09 02:30:00,2014-03-09 02:40:00,{passengers},{miles},-73.9,40.7,1,N,-73.8,40.8,CRD,5,0,0.5,1,0,6.5"
FEATURE = json.dumps(
    {
        "geometry": {"coordinates": [box(0, 0, 1, 1)], "type": "Polygon"},
        "properties": {
            "OBJECTID": 7,
            "GEOID": "007",
            "objectid": 8,
            "neighborhood": 'Café "},]',
        },
    }
)


def apply_column_function(spark, function, texts):
    df = frame(spark, "no int, value string", enumerate(texts))
    return [row[1] for row in sorted_rows(df.select("no", function(F.col("value"))))]


def test_number_parsing(spark):
    valid = {".5": 0.5, "1.": 1.0, "+0.8": 0.8, "9E-1": 0.9, "  -2 ": -2.0}
    invalid = [None, "", " ", ".", "NaN", "Infinity", "-inf", "\\N", "1e999"]
    invalid += ["1d", "1f", "0x1p3", "1.2.3", "1 2", "\t1"]
    assert apply_column_function(spark, text.to_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_integer_parsing(spark):
    texts = [" +7 ", "-0012", "2147483647", "2147483648", "1.0", "1e2", "two", ""]
    assert apply_column_function(
        spark, lambda value: text.parse_integer(value, "int"), texts
    ) == [7, -12, 2147483647, *[None] * 5]


def test_timestamp_parsing_is_timezone_naive_and_rejects_invalid_values(spark):
    valid = {
        " 2014-03-09 02:30:00 ": "2014-03-09 02:30",
        "3/9/2014 02:30:07": "2014-03-09 02:30:07",
        "02/29/2016 7:05": "2016-02-29 07:05",
    }
    invalid = [
        "2014-02-30 10:00:00",
        "2/29/2015 7:05",
        "13/1/2015 7:05",
        "2014-01-01",
        "2014-01-01T10:00:00",
    ]
    invalid += [
        "2014-01-01 24:00:00",
        "2014-01-01 10:00:60",
        "2014-01-01 10:00:00Z",
        "0000-01-01 00:00:00",
        "now",
    ]
    actual = apply_column_function(
        spark,
        lambda value: text.to_time(value, month_first_too=True),
        [*valid, *invalid],
    )
    assert actual == [*map(at, valid.values()), *[None] * len(invalid)]
    assert apply_column_function(spark, text.to_time, ["3/9/2014 02:30:07"]) == [None]


def test_csv_parsing_matches_stdlib_csv(spark):
    texts = [
        'a,"b,c",,"d ""e"" f",',
        '"unclosed, to the end',
        'in"side, x ,""',
        '"a"b,"""",","',
        '"' + '"",' * 20_000,
    ]
    actual = apply_column_function(
        spark, lambda line: F.transform(text.split_csv_line(line), text.unquote), texts
    )
    assert actual == [next(csv.reader([line])) for line in texts]


def test_taxi_lines_are_classified_by_first_matching_rule(spark):
    classes = {
        "vendor_id,pickup_datetime": "header",
        "   ": "blank",
        "KAB,2014-01-01 10:00:00,,1,0.5,-73.9": "too_few_fields",
        TRIP_LINE_TEMPLATE.format(passengers=1, miles="NaN"): "bad_number",
        TRIP_LINE_TEMPLATE.format(passengers=1, miles=" "): "incomplete",
        TRIP_LINE_TEMPLATE.format(passengers="two", miles="0.5") + ",extra": "complete",
        " ,,,,0,0,0,,,0,0": "complete",
    }
    raw_lines = lines(spark, classes)
    assert [
        row.line_class
        for row in taxi.classify_lines(raw_lines).sort("line_no").collect()
    ] == [*classes.values()]
    assert sorted_rows(taxi.parse_complete_trips(raw_lines).select("line_no")) == [
        (6,),
        (7,),
    ]
    assert taxi.parse_complete_trips(raw_lines, taxi.POSITION_FIELDS).count() == 4
    rejected = taxi.rejected_lines(raw_lines).select("line_no", "reason")
    assert sorted_rows(rejected) == [(3, "too_few_fields"), (4, "bad_number")]
    parsed = taxi.parse_trips(raw_lines).select(
        "line_no", "vendor_id", "passenger_count", "total_amount"
    )
    assert sorted_rows(parsed) == [
        (5, "KAB", 1, 6.5),
        (6, "KAB", None, 6.5),
        (7, None, None, None),
    ]


@also_on_odd_city
def test_every_malformed_taxi_line_is_rejected(spark, data_dir, duck):
    is_skipped = "starts_with(line_text, 'vendor_id') OR trim(line_text) = ''"
    malformed = duck.sql(
        f"SELECT file_name, line_no FROM {TAXI_FIELDS} WHERE NOT ({is_skipped}) AND {IS_MALFORMED}"
    )
    rejected = taxi.rejected_lines(read_table(spark, data_dir, "taxi_lines"))
    assert sorted_rows(rejected.select("file_name", "line_no")) == sorted_rows(
        malformed.fetchall()
    )


def test_bike_parsing_skips_first_line_and_reads_latitude_first(spark):
    valid_line = '"60","1/2/2015 3:04","",5,"Plaza, ""North"" ","40.70","-73.9",\\N,NULL,"x","-73.8"'
    raw_lines = lines(spark, [valid_line, valid_line, "", valid_line[:30]])
    rides = bike.parse_rides(raw_lines).select(
        "start_time",
        "start_station_name",
        "start_latitude",
        "end_station_name",
        "end_latitude",
        "gender",
    )
    assert sorted_rows(rides) == [
        (at("2015-01-02 03:04"), 'Plaza, "North" ', 40.7, None, None, None)
    ]
    assert sorted_rows(bike.get_rejected_lines(raw_lines).select("line_no")) == [(4,)]


def test_geojson_repairs_only_single_trailing_comma_after_last_feature(spark):
    readable = {
        "plain": f'{{"features": [{FEATURE}]}}',
        "comma": f'{{"features": [{FEATURE} ,\n ], "type": "FeatureCollection"}}',
    }
    unreadable = {
        "two commas": f'{{"features": [{FEATURE},,]}}',
        "comma elsewhere": f'{{"bbox": [0, 1,], "features": [{FEATURE}]}}',
        "commas in both": f'{{"features": [{FEATURE},], "bbox": [0, 1,]}}',
        "only a comma": '{"features": [,]}',
        "cut off": f'{{"features": [{FEATURE}, {FEATURE[:40]}',
        "not closed": f'{{"features": [{FEATURE}]',
        "text behind": f'{{"features": [{FEATURE}]}} done',
        "brace behind": f'{{"features": [{FEATURE}]}}}}',
        "in an array": f'[{{"features": [{FEATURE}]}}]',
        "single quotes": f"{{'features': [{FEATURE}]}}",
        "not an array": f'{{"features": {FEATURE}}}',
        "error reply": '{"error": "try later"}',
        "nothing": "",
    }
    files = geojson.parse_collections(
        table(spark, "layer_files", (readable | unreadable).items())
    )
    assert {
        row.file_name for row in files.where("reason IS NOT NULL").collect()
    } == set(unreadable)
    zones = geojson.explode_zones(files, ZONE_PROPERTIES).drop("props", "zone_pos")
    assert sorted_rows(zones) == [
        (name, name == "comma", 7, "007", 'Café "},]', "Polygon", [[box(0, 0, 1, 1)]])
        for name in sorted(readable)
    ]


def test_non_polygon_features_keep_their_index(spark):
    features = '[{"geometry": null}, {"properties": null, "geometry": {"type": "Point", "coordinates": [1, 2]}}, null]'
    files = geojson.parse_collections(
        table(spark, "layer_files", [("a", f'{{"features": {features}}}')])
    )
    zones = geojson.explode_zones(files, ZONE_PROPERTIES).select(
        "zone_pos", "objectid", "geom_type", "coordinates"
    )
    assert sorted_rows(zones) == [
        (0, None, None, None),
        (1, None, "Point", None),
        (2, None, None, None),
    ]


def test_unreadable_layer_raises(spark, tmp_path):
    (tmp_path / "blocks.geojson").write_text(f'{{"features": [{FEATURE}')
    with pytest.raises(Exception, match="Cannot read the layer blocks.geojson"):
        maps.read_zones(spark, [str(tmp_path)], geojson.BLOCK_PROPERTIES)


def test_layer_reader_accepts_bom_and_rejects_missing_properties(spark, tmp_path):
    (tmp_path / "my blocks.geojson").write_text(
        f'{{"features": [{FEATURE}]}}', encoding="utf-8-sig"
    )
    assert (
        maps.read_maps(spark, [str(tmp_path)]).report.first().map_name
        == "my blocks.geojson"
    )
    assert (
        maps.read_zones(spark, [str(tmp_path)], geojson.BLOCK_PROPERTIES)
        .first()
        .objectid
        == 7
    )
    with pytest.raises(ValueError, match="boroname"):
        maps.read_zones(spark, [str(tmp_path)], geojson.BOROUGH_PROPERTIES)


def test_parses_saved_rankings_and_served_block_ids(spark):
    texts = [
        "(u'Staten Island', [(12, 7), (13, 5)])",
        "u'Hell'sGate',[4,1]",
        "u'Bronx',[]",
        "u'Bronx',[1,2,3]",
        " ",
    ]
    texts.append(f"u'Bronx',[1,2,3,{2**63}]")
    entries = saved.parse_ranking_entries(lines(spark, texts)).drop("file_name")
    borough = "Staten Island"
    assert sorted_rows(entries) == [
        (1, 1, borough, 12, 7),
        (1, 2, borough, 13, 5),
        (2, 1, "Hell'sGate", 4, 1),
    ]
    assert sorted_rows(
        saved.get_malformed_rankings(lines(spark, texts)).select("line_no")
    ) == [(4,), (6,)]
    assert sorted_rows(
        saved.parse_block_ids(lines(spark, [" 12\t", "12", "-1", "None", "", "1.0"]))
    ) == [(-1,), (12,), (12,)]


def test_line_numbers_continue_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 700)
    configure("spark.sql.files.openCostInBytes", 10)
    expected = []
    for name, month in (
        ("run a+b/2013-01/part.csv", "2013-01"),
        ("other/trips 201302/part.csv", "2013-02"),
    ):
        texts = [
            "" if line_no % 7 == 0 else f"line {line_no} of {month}"
            for line_no in range(1, 300)
        ]
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text("\r\n".join(texts))
        expected += [
            (name, line_no, month, line) for line_no, line in enumerate(texts, start=1)
        ]
    pattern = [f"{tmp_path}/*/*/part.csv"]
    assert sorted_rows(read_lines(spark, pattern)) == sorted_rows(expected)
    assert (
        read_lines(spark, list_files_by_month(spark, pattern)["2013-01"]).count() == 299
    )


def test_missing_file_month_raises_only_when_column_is_evaluated(spark, tmp_path):
    (tmp_path / "station list.csv").write_text("only line")
    raw_lines = read_lines(spark, [str(tmp_path)])
    assert sorted_rows(raw_lines.drop("file_month")) == [
        ("station list.csv", 1, "only line")
    ]
    with pytest.raises(Exception, match="must contain yyyy-MM: station list.csv"):
        raw_lines.collect()


@pytest.mark.parametrize("step", [1, 3], ids=["gapless", "with gaps"])
def test_csv_merge_keeps_only_first_header(spark, step):
    files = [("2013-07", "z.csv"), ("2013-08", "B.csv"), ("2013-08", "a.csv")]
    rows = [
        (name, line_no, month, f"{name} {line_no}")
        for month, name in files
        for line_no in range(1, 20, step)
    ]
    expected = [
        (name, line_no, line)
        for name, line_no, _, line in rows
        if line_no > 1 or name == "z.csv"
    ]
    merged = merge_csv_lines(table(spark, "bike_lines", rows[::-1]), lines_per_page=4)
    assert sorted_rows(merged) == [
        (merged_no, *row) for merged_no, row in enumerate(expected, start=1)
    ]

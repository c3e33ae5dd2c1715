"""Tests for reading GeoJSON across many splits and chunks. All inputs are synthetic, and many are deliberately invalid."""

import gzip
import json
import shutil
from itertools import batched

import pytest

from dockscout.jobs import layers
from dockscout.plans.layer_files import export_layer
from dockscout.sources import maps
from dockscout.sources.geojson import BLOCK_PROPERTIES
from dockscout.sources.tables import read_table
from tests.helpers import box, sorted_rows

EDGE_CASE_NAMES = [
    "plain",
    '}, {"features": [',
    "ends in a backslash \\",
    '\\"{[',
    "é東🙂",
    "],\n{{{",
    "",
]
FEATURES = [
    {
        "type": "Feature",
        "properties": {
            "OBJECTID": i,
            "GEOID": f"{i:05d}",
            "name": name,
            "features": [{"nested": [i, {}]}],
        },
        "geometry": (
            {"type": "Polygon", "coordinates": [box(i, 0.1, i + 1, 1 / 3)]}
            if i % 9
            else None
        ),
    }
    for i, name in enumerate(EDGE_CASE_NAMES * 9)
]
FEATURE = json.dumps(FEATURES[1])
COLLECTION = {
    "type": "FeatureCollection",
    "name": 'a "features": [{ of its own',
    "crs": {"type": "name", "properties": {"name": "CRS84"}},
    "links": [{"rel": "self"}, {"rel": "next"}],
    "features": FEATURES,
    "bbox": [0, 0, 64, 1],
    "tags": [],
}


@pytest.fixture
def small_splits(configure):
    configure("spark.sql.files.maxPartitionBytes", 6007)
    configure("spark.sql.files.openCostInBytes", 10)


def write_parts(directory, text, name_template):
    directory.mkdir()
    for i, lines in enumerate(batched(text.splitlines(keepends=True), 170)):
        (directory / name_template.format(i)).write_text("".join(lines))


@pytest.mark.parametrize(
    "chunk_bytes", [1, 2000], ids=["a chunk per brace", "several features per chunk"]
)
def test_all_file_layouts_yield_same_features(
    spark, tmp_path, small_splits, chunk_bytes
):
    compact = json.dumps(COLLECTION, separators=",:")
    indented = json.dumps(COLLECTION, indent=1, ensure_ascii=False)
    (tmp_path / "one line+.json").write_text(compact)
    (tmp_path / "windows.json").write_text(
        indented, encoding="utf-8-sig", newline="\r\n"
    )
    (tmp_path / "packed.json.gz").write_bytes(gzip.compress(compact.encode()))
    (tmp_path / "comma.json").write_text(compact.replace('],"bbox"', ',\n],"bbox"'))
    write_parts(tmp_path / "parts", indented, "part-{}.txt")

    loaded = maps.read_maps(spark, [f"{tmp_path}/*"], chunk_bytes=chunk_bytes)
    names = sorted(path.name for path in tmp_path.iterdir())
    assert sorted_rows(loaded.report) == [
        (name, len(FEATURES), name == "comma.json", None) for name in names
    ]
    actual = [
        (name, position, json.loads(text))
        for name, position, text in sorted_rows(loaded.features)
    ]
    assert actual == [
        (name, *indexed_feature)
        for name in names
        for indexed_feature in enumerate(FEATURES)
    ]


def test_invalid_maps_report_reason_and_yield_no_features(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(maps, "MAX_FRAME_BYTES", 1000)
    reasons = {
        '{"features": [ ]}': None,
        '{"features": [null, 1]}': None,
        f'{{"features": [{FEATURE},,]}}': "malformed",
        f'{{"features": [{FEATURE} {FEATURE}]}}': "malformed",
        f'{{"features": [{FEATURE}, {{"id": NaN}}]}}': "malformed",
        f'{{"features": [{FEATURE}, "id": 1]}}': "malformed",
        f'{{"features": [{FEATURE}}}]': "malformed",
        f'{{"bbox": [0, 1,], "features": [{FEATURE}]}}': "malformed",
        f'{{"features": [{FEATURE}]}} done': "malformed",
        f'{{"features": [{FEATURE}]}}}}': "malformed",
        f'{{"features": [{FEATURE}]}}' * 2: "malformed",
        f"{{'features': [{FEATURE}]}}": "malformed",
        '{"features": [,]}': "malformed",
        "<html>Try again later</html>": "malformed",
        f'{{"features": [{FEATURE}, {FEATURE[:35]}': "cut_off",
        f'{{"features": [{FEATURE}]': "cut_off",
        '{"error": {"features": []}}': "no_features_array",
        f"{FEATURE}\n" * 50: "oversized",
        "": "empty",
    }
    for i, text in enumerate(reasons):
        (tmp_path / f"{i:02d}").write_text(text)
    loaded = maps.read_maps(spark, [str(tmp_path)], chunk_bytes=100)
    assert (
        dict(zip(reasons, (row[-1] for row in sorted_rows(loaded.report)), strict=True))
        == reasons
    )
    assert sorted_rows(
        loaded.zones({}).select("map_name", "zone_pos", "coordinates")
    ) == [("01", 0, None), ("01", 1, None)]


def test_exported_layer_round_trips_through_part_files(
    spark, data_dir, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    blocks_df = read_table(spark, data_dir, "region_blocks")
    export_layer(blocks_df, str(tmp_path))
    assert len(list(tmp_path.glob("part-*"))) > 1

    def collect_sorted(layer_df):
        rows = layer_df.sort("zone_pos").collect()
        return [
            (
                row.objectid,
                row.geoid,
                json.loads(row.props),
                row.geom_type,
                row.coordinates,
            )
            for row in rows
        ]

    assert collect_sorted(
        maps.read_zones(spark, [str(tmp_path)], BLOCK_PROPERTIES)
    ) == collect_sorted(blocks_df)


def test_detects_missing_truncated_or_duplicated_middle_part(
    spark, data_dir, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    blocks_df = read_table(spark, data_dir, "region_blocks")
    export_layer(blocks_df, f"{tmp_path}/export")
    parts = sorted(path.name for path in tmp_path.glob("export/part-*"))
    middle_part = parts[len(parts) // 2]
    copies_dir = tmp_path / "copies"
    for name in ("lost", "shortened", "doubled", "whole copy"):
        shutil.copytree(
            tmp_path / "export", copies_dir / name, ignore=shutil.ignore_patterns(".*")
        )
    (copies_dir / "lost" / middle_part).unlink()
    (copies_dir / "shortened" / middle_part).write_text(
        (tmp_path / "export" / middle_part).read_text().split("\n", 1)[1]
    )
    shutil.copy(
        copies_dir / "doubled" / middle_part,
        copies_dir / "doubled" / f"{middle_part}.again",
    )

    other_part_paths = [
        f"{tmp_path}/export/{name}" for name in parts if name != middle_part
    ]
    loaded = maps.read_maps(spark, [f"{copies_dir}/*", *other_part_paths])
    incomplete_maps = ["copies/doubled", "copies/lost", "copies/shortened", "export"]
    assert sorted_rows(loaded.unreadable()) == [
        (name, "incomplete") for name in incomplete_maps
    ]
    assert sorted_rows(loaded.features.groupBy("map_name").count()) == [
        ("copies/whole copy", blocks_df.count())
    ]


def test_loader_reports_quarantined_maps(spark, tmp_path):
    text = json.dumps(COLLECTION, indent=1)
    write_parts(tmp_path / "whole", text, "map.{}")
    (tmp_path / "short.json").write_text(text[:-900])
    report = layers.load_large_layer(
        spark, [f"{tmp_path}/whole/", f"{tmp_path}/short.json"], f"{tmp_path}/out"
    )
    assert report == {"zones": len(FEATURES), "quarantined": 1}
    assert sorted_rows(spark.read.parquet(f"{tmp_path}/out/quarantine")) == [
        ("short.json", "cut_off")
    ]
    zones = spark.read.parquet(f"{tmp_path}/out/zones").sort("zone_pos").collect()
    assert [json.loads(zone.props) for zone in zones] == [
        feature["properties"] for feature in FEATURES
    ]


def test_layer_job_fails_if_no_map_is_readable(spark, tmp_path):
    (tmp_path / "reply.json").write_text('{"error": "try later"}')
    with pytest.raises(ValueError, match="No map is readable"):
        layers.zone_hulls(spark, f"{tmp_path}/reply.json", f"{tmp_path}/out")
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["quarantine"]

"""Command-line interface generated from job functions: parameters become arguments and docstrings become help text."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from dockscout.catalog import get_all_queries
from dockscout.jobs import (
    Report,
    incremental,
    layers,
    loading,
    maps,
    rankings,
    training,
)
from dockscout.session import build_session
from dockscout.sinks.outputs import overwrite_output


def query(
    spark: SparkSession, name: str, data_dir: str, *, out: str | None = None
) -> Report:
    """Run a named query on a directory of tables. Show the first rows, or write the result as Parquet to OUT/NAME."""
    result_df = get_all_queries()[name](spark, data_dir)
    if out is None:
        result_df.show()
        return {}
    overwrite_output(result_df, f"{out}/{name}")
    return {"folder": f"{out}/{name}"}


JOBS = (
    query,
    maps.candidate_sites,
    maps.candidate_map_from_saved,
    maps.load_stations,
    maps.station_blocks,
    maps.unserved_candidates,
    maps.block_activity_map,
    rankings.busiest_blocks,
    rankings.monthly_ranking_files,
    rankings.busiest_blocks_by_end,
    rankings.end_hotspot_maps,
    rankings.top_origins,
    rankings.bike_neighborhood_flows,
    rankings.station_usage,
    layers.block_layer_summary,
    layers.zone_hulls,
    layers.buffer_zones,
    layers.points_within_zones,
    layers.export_layer_geojson,
    layers.load_large_layer,
    layers.zone_map_tiles,
    loading.load_taxi_trips,
    loading.load_bike_trips,
    loading.load_zone_layers,
    loading.load_saved_rankings,
    loading.merge_bike_months,
    loading.geocode_taxi_trips,
    incremental.upsert_taxi_corrections,
    incremental.monthly_block_counts_upsert,
    incremental.station_registry_upsert,
    incremental.approx_distinct_bikes,
    incremental.stream_taxi_ingest,
    incremental.stream_candidate_sites,
    incremental.stream_daily_demand,
    incremental.stream_sliding_flows,
    incremental.stream_pickup_bursts,
    incremental.stream_bike_positions,
    incremental.stream_taxi_bike_matches,
    incremental.export_table,
    training.block_bike_demand_model,
    training.cycling_time_model,
    training.rider_type_model,
    training.demand_forecast,
)

ARGUMENT_HELP = {
    "trip_files": "taxi CSV files, folders or glob patterns",
    "ride_files": "bike CSV files, folders or glob patterns",
    "ranking_files": "saved or compacted ranking files, folders or glob patterns",
    "layer_files": "GeoJSON files, folders or glob patterns",
    "data_dir": "a folder of Parquet tables, such as taxi_trips.parquet",
    "landing": "the folder that new files are moved into",
    "out": "the output folder",
    "stations": "the station list, as CSV",
    "served": "text files with the block id of one station per line",
    "blocks": "GeoJSON of the blocks that trips are placed in",
    "outlines": "GeoJSON of the same blocks with full outlines, for stations and maps",
    "boroughs": "GeoJSON of the boroughs",
    "neighborhoods": "GeoJSON of the neighborhoods",
    "mode": "bag: a station strikes out one ranking entry; set: all of its block's (default %(default)s)",
    "zones": "GeoJSON of any polygon layer: a file, folder or glob pattern",
    "maps": "GeoJSON files, or folders that each hold the ordered parts of one",
    "zooms": "the zoom levels to cut tiles for (default %(default)s)",
    "points": "Parquet with the columns longitude and latitude",
    "distance": "how far to grow each zone, in the layer's own units (default %(default)s)",
    "periods": "what to rank and pool: years such as 2009, months such as 2011-05, or each 'year' or 'month'",
    "layout": "document: one file; parts: ordered files that join into it; lines: one feature per line",
    "per_commit": "how many monthly deliveries to commit together (default %(default)s)",
    "top": "how many to keep per group (default %(default)s)",
    "srid": "4326 to place points in degrees, 2263 in state-plane feet (default %(default)s)",
    "resume": "skip the months that are already finished",
    "by_point": "key stations by both coordinates instead of by latitude",
    "every": "keep running and look for new files at this interval, such as '1 minute'",
}

_OPTIONS_BY_TYPE = {
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"nargs": "+", "type": int},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job, plus ``list``."""
    parser = argparse.ArgumentParser(
        prog="dockscout", description="Trip and zone analytics for bike-share planning."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(job=None)
    add_commands(subparsers.add_parser, JOBS, ARGUMENT_HELP)
    return parser


def add_commands(
    add_parser: Callable[..., argparse.ArgumentParser],
    jobs: Sequence[Callable],
    argument_help: Mapping[str, str],
) -> None:
    """Register a subcommand for each job.

    Parameters after the SparkSession become positional arguments, or options if they are keyword-only.
    """
    for job in jobs:
        subparser = add_parser(
            job.__name__.replace("_", "-"),
            help=_get_docstring_summary(job),
            description=job.__doc__,
        )
        subparser.set_defaults(job=job)
        for parameter in list(
            inspect.signature(job, eval_str=True).parameters.values()
        )[1:]:
            _add_argument(subparser, parameter, argument_help.get(parameter.name))


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its report as JSON. Invalid arguments cause a usage error before Spark starts."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    job = args.pop("job")
    if job is None:
        for name, query_func in get_all_queries().items():
            print(f"{name:30} {_get_docstring_summary(query_func)}")
    elif job is query and args["name"] not in get_all_queries():
        parser.error(f"no query is named {args['name']!r}; see the list command")
    elif report := job(build_session(), **args):
        print(json.dumps(report))


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _add_argument(
    subparser: argparse.ArgumentParser,
    parameter: inspect.Parameter,
    help_text: str | None,
) -> None:
    options = {"help": help_text, **_OPTIONS_BY_TYPE.get(parameter.annotation, {})}
    if parameter.kind is parameter.KEYWORD_ONLY:
        flag = f"--{parameter.name.replace('_', '-')}"
        required = parameter.default is parameter.empty
        subparser.add_argument(
            flag,
            required=required,
            default=None if required else parameter.default,
            **options,
        )
    else:
        subparser.add_argument(
            parameter.name, metavar=parameter.name.upper(), **options
        )

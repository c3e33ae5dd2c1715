"""Greedy maximum coverage: select sites one at a time by the additional demand that each covers."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from dockscout.storage import materialize

SHORTLIST_SIZE = 500


class SelectedSite(NamedTuple):
    """A selected site and its marginal gain in covered demand."""

    site: int
    gain: int
    opened_by: list[int]


def greedy_cover(
    candidates: DataFrame, shortlist: int = SHORTLIST_SIZE
) -> Iterator[SelectedSite]:
    """Repeatedly yield the eligible site that covers the most uncovered demand, until no such site adds any.

    ``candidates`` has one row per ``site``, with ``covers`` (a map from each item it covers to that item's demand),
    ``is_open`` (whether it is eligible), and ``opened_by`` (the sites whose selection would make it eligible). Ties
    are broken by the lower site ID.

    Spark ranks all sites and the top ``shortlist`` are collected to the driver. Gains never increase, so selections
    from the shortlist are exact as long as they outrank the best excluded site. After that, Spark ranks them again.
    """
    candidates = materialize(
        candidates.select("site", "covers", "is_open", "opened_by")
    )
    selected_sites: set[int] = set()
    covered_items: set[int] = set()
    while True:
        scored = candidates.selectExpr(
            "site",
            f"map_filter(covers, (item, demand) -> NOT array_contains({_bigint_array_sql(covered_items)}, item)) AS covers",
            f"is_open OR arrays_overlap(opened_by, {_bigint_array_sql(selected_sites)}) AS is_open",
            "opened_by",
        ).withColumn(
            "gain",
            F.expr(
                "aggregate(map_values(covers), 0L, (total, demand) -> total + demand)"
            ),
        )
        top_eligible, top_ineligible = (
            scored.where(f"gain > 0 AND {condition}")
            .orderBy(F.desc("gain"), "site")
            .take(shortlist + 1)
            for condition in ("is_open", "NOT is_open")
        )
        if not top_eligible:
            return
        cutoff_priority = max(
            map(_priority_key, top_eligible[shortlist:] + top_ineligible[shortlist:]),
            default=None,
        )
        local_candidates = [row.asDict() for row in top_eligible + top_ineligible]

        best = local_candidates[0]
        while True:
            selected_sites.add(best["site"])
            covered_items.update(best["covers"])
            yield SelectedSite(best["site"], best["gain"], best["opened_by"])
            for option in local_candidates:
                option["gain"] = sum(
                    demand
                    for item, demand in option["covers"].items()
                    if item not in covered_items
                )
                option["is_open"] = (
                    option["is_open"] or best["site"] in option["opened_by"]
                )
            best = max(
                (option for option in local_candidates if option["is_open"]),
                key=_priority_key,
            )
            if cutoff_priority and _priority_key(best) < cutoff_priority:
                break
            if best["gain"] == 0:
                return


def _priority_key(option: Row | dict) -> tuple[int, int]:
    return option["gain"], -option["site"]


def _bigint_array_sql(values: set[int]) -> str:
    return f"CAST(array({', '.join(f'{value}L' for value in sorted(values))}) AS array<bigint>)"

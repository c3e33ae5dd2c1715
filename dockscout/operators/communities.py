"""Communities of a weighted, undirected graph: groups of nodes linked mostly among themselves.

The search takes turns at merging whole communities and at moving single nodes (after Blondel and others, 2008).
Merges work on the graph of the communities, which is contracted again after each pass and so shrinks quickly.

In a pass every unit proposes its best move at once, and proposals take their turn by gain per weight. One stands only
if it gains modularity whichever of the others stand too, so modularity rises with every pass and the search ends.
Weights are summed as integers, so the result does not depend on how the links are partitioned. Ties go by a hash of the
id, which keeps a chain of units with rising ids from waiting for one another.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockscout.operators.frames import with_join_hint
from dockscout.operators.graphs import find_component_representatives, symmetrize_links
from dockscout.storage import IterationStore, materialize_as_parquet

# Gains below this share of all weight may be rounding.
_MIN_GAIN = 1e-10
# No lookup table here takes more memory than this for each node of the graph.
_LOOKUP_BYTES_PER_NODE = 192
_LINK, _VOLUME, _MEMBER = range(3)
# Any two units that pass the same door cost the product of their degrees, half each, except that the first pays nothing
# and the other all. So a crowd is one sum and one minimum, and this is the degree that one unit has to pay for.
_CONCURRENT_DEGREE_SQL = "(if(turn = first, 0, crowd - turn.degree + first.degree) / 2)"


def find_communities(
    links: DataFrame, at_least_as_good_as: DataFrame | None = None
) -> DataFrame:
    """Each ``node`` of the links (``source``, ``target``, integer ``weight``) with its ``degree`` and ``community``.

    A community is connected and named after its lowest node, and no merge or single move would raise modularity.
    If a known division (``node``, integer ``community``) scores higher than the one found, the search restarts from it.
    """
    with IterationStore(links.sparkSession) as tables:
        links = tables.store(
            symmetrize_links(links)
            .groupBy("source", "target")
            .agg(F.sum("weight").alias("weight"))
        )
        degrees = tables.store(
            links.groupBy(F.col("source").alias("node")).agg(
                F.sum("weight").alias("degree")
            )
        )
        search = _CommunitySearch(
            links, *degrees.selectExpr("count(*)", "greatest(sum(degree), 1)").first()
        )

        singles = degrees.withColumn("community", F.col("node"))
        division = search.climb(
            singles,
            contracted=_build_merge_state(
                links.toDF("home", "away", "weight"), singles
            ),
        )
        if at_least_as_good_as is not None:
            known = degrees.join(at_least_as_good_as, "node")
            if search.lead(known, over=division) > _MIN_GAIN / 100:
                division = search.climb(tables.store(known))
        return division


@dataclass(frozen=True)
class _CommunitySearch:
    """The graph, with links in both directions. A *division* has each ``node``, its ``degree`` and ``community``."""

    links: DataFrame
    nodes: int
    total: int

    def climb(
        self, division: DataFrame, contracted: DataFrame | None = None
    ) -> DataFrame:
        """Improve a division until nothing gains. A community that moves have torn is split, and may gain again."""
        while True:
            with IterationStore(self.links.sparkSession) as divisions:
                settled = self._move_nodes(
                    self._merge(division, divisions, contracted), divisions
                )
                while (merged := self._merge(settled, divisions)) is not settled:
                    settled = self._move_nodes(merged, divisions)
                division, contracted = (
                    materialize_as_parquet(
                        self._connected_pieces(settled), "communities"
                    ),
                    None,
                )
            if division.where("is_torn").isEmpty():
                return division.drop("is_torn")
            division = division.drop("is_torn")

    def lead(self, division: DataFrame, over: DataFrame) -> float:
        """By how much the modularity of one division exceeds that of another."""
        both = (
            self._ties(division)
            .withColumn("sign", F.lit(1))
            .union(self._ties(over).withColumn("sign", F.lit(-1)))
        )
        term = f"sum(if(home = away, weight, 0)) / {self.total}d - pow(sum(weight) / {self.total}d, 2) AS term"
        return (
            both.groupBy("sign", "home")
            .agg(F.expr(term))
            .selectExpr("nvl(sum(sign * term), 0)")
            .first()[0]
        )

    def _merge(
        self,
        division: DataFrame,
        divisions: IterationStore,
        contracted: DataFrame | None = None,
    ) -> DataFrame:
        """Merge communities until no merge gains. ``contracted`` is the division's ledger, if it is at hand."""
        with IterationStore(self.links.sparkSession) as ledgers, IterationStore(
            self.links.sparkSession
        ) as decisions:
            if contracted is None:
                contracted = ledgers.store(
                    _contract_graph(_build_merge_state(self._ties(division), division))
                )
            ledger = contracted
            while True:
                links, volumes, members = (
                    ledger.where(F.col("kind") == kind)
                    for kind in (_LINK, _VOLUME, _MEMBER)
                )
                offers = self._with_volumes(links, volumes.select("home", "weight"))
                offers = offers.selectExpr(
                    "*", "home AS unit", "home_volume AS degree", "0 AS inner"
                )
                parties = decisions.advance(self._parties(self._proposals(offers)))
                if parties.isEmpty():
                    merged = members.selectExpr(
                        "node", "weight AS degree", "home AS community"
                    )
                    return (
                        division if ledger is contracted else divisions.advance(merged)
                    )
                moves = self._standing_merges(parties)
                ledger = ledgers.advance(
                    _contract_graph(
                        self._moved(self._moved(ledger, moves, "home"), moves, "away")
                    )
                )

    def _parties(self, proposals: DataFrame) -> DataFrame:
        """Each ``unit`` with its own proposal, and the ``first`` turn and the ``crowd`` of those that would join it.

        A proposal keeps its ``away`` only if it comes before its host's own, and its tie is then ``lost`` to a host
        that leaves. Merges end no other ties, so the links need not be read again.
        """
        guests = proposals.join(
            self._lookup(proposals.selectExpr("unit AS away", "turn AS host_turn")),
            "away",
            "left",
        )
        both_ends = guests.selectExpr(
            "*", "nvl(turn < host_turn, true) AS early"
        ).selectExpr(
            """stack(2, unit, if(early, away, NULL), turn, NULL, 0L,
                        away, NULL, NULL, turn, if(early, tie, 0L)) AS (unit, away, own, guest, lost)"""
        )
        return both_ends.groupBy("unit").agg(
            F.min("away").alias("away"),
            F.min("own").alias("turn"),
            F.min("guest").alias("first"),
            F.sum("guest.degree").alias("crowd"),
            F.sum("lost").alias("lost"),
        )

    def _standing_merges(self, parties: DataFrame) -> DataFrame:
        """The communities' proposals (``unit``, ``away``) whose gain exceeds all that the others could take from it."""
        hosts = self._lookup(parties.selectExpr("unit AS away", "first", "crowd"))
        guests = parties.select("unit", "away", "turn", "lost").join(hosts, "away")
        return self._still_gaining(guests, _CONCURRENT_DEGREE_SQL)

    def _move_nodes(self, division: DataFrame, divisions: IterationStore) -> DataFrame:
        """Move single nodes until no move gains."""
        with IterationStore(self.links.sparkSession) as decisions:
            while True:
                offers = (
                    self._ties(division)
                    .groupBy("unit", "degree", "home", "away")
                    .agg(
                        F.sum("weight").alias("weight"),
                        F.expr(
                            "sum(weight * int(home = away AND unit != other)) AS inner"
                        ),
                    )
                )
                offers = self._with_volumes(
                    offers, division.groupBy("community").agg(F.sum("degree"))
                )
                proposals = decisions.advance(self._proposals(offers).drop("tie"))
                if proposals.isEmpty():
                    return division
                moves = self._standing_moves(proposals)
                division = divisions.advance(
                    self._moved(division, moves, "community", unit="node")
                )

    def _standing_moves(self, proposals: DataFrame) -> DataFrame:
        """The nodes' proposals (``unit``, ``away``) whose gain exceeds all that the others could take from it.

        An earlier proposal takes by ending a tie that the gain counted on, and any takes by crowding the same door of
        a community. The earliest of all always stands.
        """
        doors = {
            "exit": "named_struct('to', false, 'of', home)",
            "entry": "named_struct('to', true, 'of', away)",
        }
        passing = proposals.selectExpr(
            "turn", f"explode(array({', '.join(doors.values())})) AS door"
        )
        crowds = self._lookup(
            passing.groupBy("door").agg(F.min("turn"), F.sum("turn.degree"))
        )

        mine = self._lookup(proposals).toDF("source", "my_home", "my_away", "my_turn")
        theirs = self._lookup(proposals).toDF(
            "target", "their_home", "their_away", "their_turn"
        )
        lost = "sum(if(their_turn < my_turn, weight * (int(my_away = their_home) + int(my_home = their_away)), 0))"
        ties = self.links.join(mine, "source").join(theirs, "target", "left")
        judged = (
            ties.groupBy(*mine.columns)
            .agg(F.expr(lost))
            .toDF(*proposals.columns, "lost")
        )
        for name, door in doors.items():
            judged = judged.join(
                crowds.toDF("door", "first", "crowd"), F.expr(f"door = {door}")
            )
            judged = judged.selectExpr(
                "* EXCEPT (door, first, crowd)", f"{_CONCURRENT_DEGREE_SQL} AS {name}"
            )
        return self._still_gaining(judged, "(exit + entry)")

    def _still_gaining(self, judged: DataFrame, crowd_share: str) -> DataFrame:
        """``IS TRUE`` draws no inferred filter, which would keep two joins from sharing one exchange."""
        cost = f"lost + turn.degree / {self.total}d * {crowd_share}"
        return judged.where(f"(turn.gain > {cost}) IS TRUE").select("unit", "away")

    def _proposals(self, offers: DataFrame) -> DataFrame:
        """Each ``unit`` that would gain by moving: its ``home``, the best ``away``, its ``turn``, its ``tie`` there."""
        pull = f"weight - degree / {self.total}d * (away_volume - home_volume + degree)"
        best = offers.groupBy("unit", "home", "degree").agg(
            F.expr(
                f"max(struct({pull} AS pull, xxhash64(away), away, weight)) FILTER (WHERE home != away) AS best"
            ),
            F.sum("inner").alias("at_home"),
        )
        gaining = best.selectExpr("*", "nvl(best.pull - at_home, 0) AS gain").where(
            f"gain > {_MIN_GAIN * self.total}d"
        )
        turn = "struct(-gain / degree AS rate, xxhash64(unit) AS lot, gain, degree) AS turn"
        return gaining.selectExpr(
            "unit", "home", "best.away", turn, "best.weight AS tie"
        )

    def _with_volumes(self, offers: DataFrame, volumes: DataFrame) -> DataFrame:
        """Both joins share one exchange only if they rename alike and no column draws an inferred filter on nulls."""
        volumes = self._lookup(volumes.toDF("community", "volume").fillna(0, "volume"))
        for end in ("home", "away"):
            offers = offers.join(
                volumes.toDF("owner", f"{end}_volume"), F.expr(f"owner = {end}")
            ).drop("owner")
        return offers

    def _connected_pieces(self, division: DataFrame) -> DataFrame:
        """The division into connected pieces, each named after its lowest node, and whether a node was torn off."""
        inner = (
            self._ties(division)
            .where("home = away")
            .selectExpr("unit AS source", "other AS target")
        )
        led = division.join(
            find_component_representatives(inner), "node", "left"
        ).withColumn("leader", F.coalesce("leader", "node"))
        groups = {"piece": "array(0, leader)", "whole": "array(1, community)"}
        members = led.selectExpr(
            "node", f"explode(array({', '.join(groups.values())})) AS key"
        )
        lowest = self._lookup(members.groupBy("key").agg(F.min("node")))
        for name, key in groups.items():
            led = led.join(lowest.toDF("key", name), F.expr(f"key = {key}")).drop("key")
        return led.selectExpr(
            "node", "degree", "piece AS community", "piece != whole AS is_torn"
        )

    def _ties(self, division: DataFrame) -> DataFrame:
        """The links from each ``unit`` of some ``degree`` to an ``other``, with their communities ``home``, ``away``.

        An array is never pruned, so both ends share one exchange although only one needs the degree.
        """
        labels = self._lookup(division.select("node", F.array("community", "degree")))
        labeled = self.links.join(labels.toDF("source", "near"), "source").join(
            labels.toDF("target", "far"), "target"
        )
        return labeled.selectExpr(
            "source AS unit",
            "target AS other",
            "near[0] AS home",
            "far[0] AS away",
            "weight",
            "near[1] AS degree",
        )

    def _moved(
        self, rows: DataFrame, moves: DataFrame, label: str, unit: str | None = None
    ) -> DataFrame:
        """Give a new ``label`` to the rows whose ``unit``, by default that label itself, has moved."""
        joined = rows.join(
            self._lookup(moves.toDF(unit or label, "_away")), unit or label, "left"
        )
        return joined.withColumn(label, F.coalesce("_away", label)).select(
            *rows.columns
        )

    def _lookup(self, rows: DataFrame) -> DataFrame:
        return with_join_hint(rows, self.nodes * _LOOKUP_BYTES_PER_NODE)


def _build_merge_state(ties: DataFrame, division: DataFrame) -> DataFrame:
    """All that merges add up, in one table, so that one relabeling and one aggregate carry it to the next pass.

    By its ``kind``, a row's ``weight`` is that of a link from ``home`` to ``away``, the volume of ``home``, or the
    degree of a ``node`` that is a member of it.
    """
    own = f"stack(2, {_VOLUME}, NULL, {_MEMBER}, node) AS (kind, node)"
    nodes = division.selectExpr(
        own, "community AS home", "community AS away", "degree AS weight"
    )
    return nodes.unionByName(
        ties.selectExpr(f"{_LINK} AS kind", "NULL AS node", "home", "away", "weight")
    )


def _contract_graph(ledger: DataFrame) -> DataFrame:
    """Sum the rows that merges have made alike. A community's inner weight becomes a link to itself."""
    return ledger.groupBy("kind", "node", "home", "away").agg(
        F.sum("weight").alias("weight")
    )

"""Square grid indexing for expressing spatial joins as equi-joins."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cell_key(column: str, row: str) -> Column:
    """Pack a cell's column and row into a bigint key. Bitwise operations avoid overflow on extreme coordinates."""
    return F.expr(f"shiftleft({row}, 32) ^ ({column} & 4294967295)")


@dataclass(frozen=True)
class Grid:
    """A square grid whose cell size is a power of two, so that cell boundaries are exact in floating point."""

    side: float

    @classmethod
    def near(cls, cell_size: float | None) -> Grid:
        """Create a grid with ``cell_size`` rounded to a power of two.

        Defaults to 1 if the size is None or zero, since any grid works for an empty layer.
        """
        return cls(2.0 ** round(math.log2(cell_size or 1.0)))

    def index(self, coordinate: str) -> str:
        """Return SQL for the index of the grid column or row that contains a coordinate."""
        return f"floor(({coordinate}) * {1 / self.side}d)"

    def border(self, index: str) -> str:
        """Return SQL for the lower boundary coordinate of a grid column or row."""
        return f"(({index}) * {self.side}d)"

    def span(self, low: str, high: str) -> Column:
        """Explode the coordinate range ``low`` to ``high`` into grid column or row indexes."""
        return F.expr(f"explode(sequence({self.index(low)}, {self.index(high)}))")

    def cell_of(self, x: str, y: str) -> Column:
        return cell_key(self.index(x), self.index(y))

    def cover(self, bbox_df: DataFrame) -> DataFrame:
        """Explode each row into one row per cell that its bounding box (``min_x`` .. ``max_y``) intersects.

        Adds ``cell_x``, ``cell_y`` and the join key ``cell``.
        """
        return (
            bbox_df.withColumn("cell_x", self.span("min_x", "max_x"))
            .withColumn("cell_y", self.span("min_y", "max_y"))
            .withColumn("cell", cell_key("cell_x", "cell_y"))
        )

"""Writers for rankings, maps, month-partitioned tables and incrementally merged tables."""

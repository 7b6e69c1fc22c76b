"""Storage layer: date-partitioned snapshots, atomically updated tables and scratch space."""

"""Reading and writing tables: feeds, the day-partitioned history and dated state snapshots."""

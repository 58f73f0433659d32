"""Jobs that write: landing, state refresh, daily and gated loads, backfills, replays and reprocessing checks."""

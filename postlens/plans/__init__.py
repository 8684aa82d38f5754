"""Multi-step runs: writing the posts tables, the full keyword analysis, incremental and backfill loads."""

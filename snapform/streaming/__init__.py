"""Structured Streaming versions of the incremental jobs: the gameweek calendar,
fixture upserts, team form and bootstrap document routing."""

"""snapform: snapshot, form and leaderboard analytics for fantasy football on Spark.

The library turns a daily snapshot log of a fantasy game's feed and a match
provider's feed into staged, intermediate and core tables, and answers
leaderboard and audit questions over them. Every job is a DataFrame plan:
Catalyst and AQE choose join strategies, and the work is partitioned by the
scope columns (competition, season) plus the entity being followed.
"""

SCOPE = ("competition", "season_year")

__all__ = ["SCOPE"]

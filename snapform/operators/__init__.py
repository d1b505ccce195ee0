"""General DataFrame operators: snapshot selection, entity series, ranking,
exploration filters and data-quality checks. They take column names and know
nothing about football."""

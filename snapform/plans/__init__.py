"""Composed models (staging, intermediate, core) and the serving and audit
queries built from them. Each public job takes a Spark session and the folder of
raw tables and returns a lazy DataFrame."""

"""Runnable jobs: one function per query, taking a Spark session and the folder
of raw tables (plus optional parameters) and returning a lazy DataFrame. Jobs
that store tables also take a warehouse folder; by default they use a new folder
under the session's shared checkpoint folder."""

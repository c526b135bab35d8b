"""Runnable jobs: each takes a session and the folder of raw input tables and
returns its result as a DataFrame. Jobs that write layer tables put them in a
fresh workspace under ``spark.checkpoint.dir``."""

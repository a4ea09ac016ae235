"""Runnable jobs: each takes ``(spark, raw_dir)`` plus an optional lake root and
reporting day, reads the landing-zone extract, writes what it must to the lake and
returns its result as a DataFrame."""

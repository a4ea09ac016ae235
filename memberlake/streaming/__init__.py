"""Structured Streaming versions of the ingest and reporting jobs.

Each job reads a landing-zone table as an append-only file stream with its
declared schema, keeps a checkpoint in the lake, processes every available file
and stops (``trigger(availableNow=True)``).  Re-running with the same lake resumes
from the checkpoint: nothing is lost and nothing is counted twice.
"""

"""Sources and sinks: declared schemas, landing-zone reads and the lake's table writes."""

from memberlake.sources.lake import Lake
from memberlake.sources.raw import RawTables, raw_path, read_raw

__all__ = ["Lake", "RawTables", "raw_path", "read_raw"]

"""The register of erased members, which keeps later loads from bringing them back.

It holds member ids and nothing else, under ``_state/erased_members`` of a lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from memberlake.sources.lake import Lake

REGISTER = "erased_members"


def erased_members(lake: Lake) -> DataFrame | None:
    """The ids (column ``erased_id``) erased from ``lake``, or None if nobody was."""
    path = lake.state_path(REGISTER)
    return lake.read_path(path, schema="erased_id bigint") if lake.exists(path) else None


def record_erased(lake: Lake, member_ids: DataFrame) -> DataFrame:
    """Add ``member_ids`` (one column) to the register and return all ids it now holds."""
    new = member_ids.toDF("erased_id").where("erased_id IS NOT NULL").distinct()
    known = erased_members(lake)
    if known is not None:
        new = new.join(known, "erased_id", "left_anti")
    lake.write(new, "_state", REGISTER, mode="append")
    return erased_members(lake)


def without_erased(lake: Lake, rows: DataFrame) -> DataFrame:
    """``rows`` without those of erased members; rows without a member stay."""
    gone = erased_members(lake) if "member_id" in rows.columns else None
    return rows if gone is None else rows.join(gone, rows["member_id"] == gone["erased_id"], "left_anti")

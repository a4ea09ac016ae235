"""Incremental loads: processing newly committed days, and replaying activity whose member
arrived late."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlake.config import ensure_checkpoint_dir
from memberlake.jobs.common import Run
from memberlake.jobs.gold import GoldInput, write_gold
from memberlake.operators.joins import valid_activity
from memberlake.plans import rollups
from memberlake.plans import silver as plans
from memberlake.sources import feeds, schemas
from memberlake.sources.lake import Lake

PROCESSED = "processed_loads"


def ready_days(markers: DataFrame, layer: str = "bronze") -> DataFrame:
    """(table_name, partition_date) with at least one successful commit of ``layer``; reruns count once."""
    ok = markers.where((F.col("layer") == layer) & F.col("success"))
    return ok.select("table_name", "partition_date").distinct()


def new_days(markers: DataFrame, processed: DataFrame, layer: str = "bronze") -> DataFrame:
    """Ready days not yet recorded as processed."""
    done = processed.select("table_name", "partition_date")
    return ready_days(markers, layer).join(done, ["table_name", "partition_date"], "left_anti")


def _validated(run: Run, table: str, raw_rows: DataFrame, members: DataFrame) -> DataFrame:
    if table == "checkins":
        return plans.silver_checkins(raw_rows, members)
    if table == "facility_usage":
        return plans.silver_facility_usage(raw_rows, members)
    if table == "retail":
        return plans.silver_retail(raw_rows, members)
    # Every valid request is kept; the earliest per member is chosen on read, so
    # days loaded out of order still give each member its earliest request.
    valid = valid_activity(raw_rows, members, F.col("timestamp"))
    return valid.select(
        "cancel_id", "member_id", "reason", "timestamp", "join_date", F.col("timestamp").alias("cancellation_date")
    )


def processed_days(run: Run) -> DataFrame:
    """The days recorded as processed in the lake; a new lake takes over those of the extract."""
    if not run.lake.committed("_state", PROCESSED):
        run.lake.write_and_commit(run.raw.processed_loads, "_state", PROCESSED)
    return run.spark.read.schema(schemas.PROCESSED_LOADS).parquet(run.lake.state_path(PROCESSED))


def load_days(run: Run, days: DataFrame) -> None:
    """Validate the raw rows of ``days`` (table_name, partition_date) into the silver tables.

    Each day becomes a load of its table, so that loading it again replaces its rows.
    """
    wanted: dict[str, list[dt.date]] = {}
    for table, day in days.select("table_name", "partition_date").collect():
        wanted.setdefault(table, []).append(day)
    for table in schemas.FACT_IDS:
        dates = wanted.get(table, [])
        if not dates:
            continue
        day = F.to_date("timestamp")
        rows = _validated(run, table, run.raw[table].where(day.isin(dates)), run.members)
        feeds.add_loads(run.lake, table, rows.withColumn(feeds.LOAD, day.cast("string")), [d.isoformat() for d in dates])


def _find_new_days(run: Run) -> DataFrame:
    """Stores and returns the new days of all feeds with their raw rows (0 when there are none)."""
    todo = new_days(run.raw.load_markers, processed_days(run))
    rows = None
    for table in schemas.FEED_TABLES:
        part = run.raw[table].select(F.lit(table).alias("table_name"), F.to_date("timestamp").alias("partition_date"))
        rows = part if rows is None else rows.unionByName(part)
    counts = rows.groupBy("table_name", "partition_date").agg(F.count(F.lit(1)).alias("row_count"))
    report = todo.join(counts, ["table_name", "partition_date"], "left").select(
        "table_name", "partition_date", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")
    )
    path = run.lake.report_path("new_partitions")
    run.lake.write(report, "_reports", "new_partitions", path=path, count=False)
    return run.spark.read.schema(report.schema).parquet(path)


def _record(run: Run, days: DataFrame) -> None:
    recorded = days.select("table_name", "partition_date", F.current_timestamp().alias("processed_ts"))
    run.lake.write(recorded, "_state", PROCESSED, mode="append")


def new_partitions(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Process bronze days that are committed but not yet processed into silver, then record them.

    A day is ready with a successful bronze commit record and new when the
    processed-loads table lacks it.  The run first stores its report (rows per new
    day, 0 when the raw table has none), then adds each new day's validated rows to the
    silver tables, and only then records the days as processed.  A second run finds nothing
    new; a run stopped before the record is written repeats only unrecorded days.
    """
    run = Run(spark, raw_dir, lake, as_of)
    days = _find_new_days(run)
    load_days(run, days)
    _record(run, days)
    return days


def _roll_up(run: Run, changed: dict[str, set[str]]) -> dict[str, DataFrame]:
    """Bring the roll-ups up to date with the silver tables and return them, merged over all loads.

    Only loads without a roll-up and those in ``changed`` are read.
    """
    merged = {}
    for name, rollup in rollups.ROLLUPS.items():
        path = run.lake.path("_rollups", name)
        loads = feeds.loads_of(run.lake, rollup.feed)
        done = {folder.removeprefix(f"{feeds.LOAD}=") for folder in run.lake.folders(path)}
        todo = [load for load in loads if load not in done or load in changed.get(rollup.feed, ())]
        silver_rows = feeds.read_loads(run.lake, rollup.feed)
        if todo:
            parts = rollup.of(silver_rows.where(F.col(feeds.LOAD).isin(todo)), feeds.LOAD)
            run.lake.replace_partitions(parts, path, feeds.LOAD, todo)
        schema = rollup.of(silver_rows, feeds.LOAD).schema
        if run.lake.folders(path):
            stored = run.spark.read.schema(schema).parquet(path).where(F.col(feeds.LOAD).isin(loads))
        else:
            stored = run.spark.createDataFrame([], schema)
        merged[name] = rollup.merged(stored)
    return merged


def incremental_refresh(spark: SparkSession, raw_dir: str, lake: str | None = None, as_of=None) -> DataFrame:
    """Load only the newly committed days into silver, bring gold up to date, and return the daily summary.

    Members are loaded whole.  Each new day becomes a load of its silver table.  Gold is merged from
    roll-ups that are kept for each load, so silver rows of earlier loads are not read again, however
    they came into the table.  Days are recorded as processed after gold is written: a run repeated
    after a stop replaces the same loads and counts no day twice, and a run without new days changes
    nothing.
    """
    run = Run(spark, raw_dir, lake, as_of)
    days = _find_new_days(run)
    run.lake.write_and_commit(run.members, "silver", "members")
    load_days(run, days)
    changed: dict[str, set[str]] = {}
    for table, day in days.select("table_name", "partition_date").collect():
        changed.setdefault(table, set()).add(day.isoformat())
    parts = _roll_up(run, changed)
    members = run.lake.read("silver", "members").select(*plans.MEMBER_COLUMNS)
    write_gold(run, GoldInput(members, feeds.read_feed(run.lake, "cancellations"), *(parts[name] for name in rollups.GOLD_ORDER)))
    summary = rollups.daily_summary(parts["checkin_days"], parts["usage_by_time"], parts["sales_by_day"])
    stored = run.publish(summary, "gold", "daily_summary")
    _record(run, days)
    return stored


QUARANTINE = "checkins_unknown_member"
REPLAY_TABLE = "checkins_by_day"
REPLAY_DAY = "checkin_date"


def first_load_checkins(lake: Lake, checkins: DataFrame, members: DataFrame) -> None:
    """Load check-ins against the members known so far; quarantine rows of unknown members.

    ``members`` is the silver member table as loaded at this point.  Valid rows go
    to silver check-ins laid out by check-in day; rows with a positive key that no
    known member has wait in quarantine for :func:`replay_late_members`.
    """
    lake.write_and_commit(members, "silver", "members")
    known = lake.read("silver", "members")
    lake.write_and_commit(plans.silver_checkins(checkins, known), "silver", REPLAY_TABLE, partition_by=(REPLAY_DAY,))
    unknown = checkins.where(F.col("member_id") > 0).join(known.select("member_id"), "member_id", "left_anti")
    lake.write_and_commit(unknown.select(*checkins.columns), "quarantine", QUARANTINE)


def replay_late_members(lake: Lake, checkins: DataFrame, members: DataFrame) -> DataFrame:
    """Re-validate after more members have loaded; return the silver check-in table.

    ``checkins`` are the raw rows, ``members`` the silver member table now loaded.
    Days holding rows of members whose joining date changed are rebuilt from the
    raw rows (only those day folders are replaced, after a checkpoint cuts their
    lineage); quarantined rows that are now valid are appended, and the rest stay
    in quarantine.  The result equals validating all check-ins against ``members``.
    """
    spark = lake.spark
    ensure_checkpoint_dir(spark)
    target = lake.path("silver", REPLAY_TABLE)
    previous = lake.read("silver", "members")
    changed = previous.alias("p").join(members.alias("m"), "member_id").where(
        ~F.col("p.join_date").eqNullSafe(F.col("m.join_date"))
    ).select("member_id")
    stored = lake.read("silver", REPLAY_TABLE)
    columns = [c for c in stored.columns if c != REPLAY_DAY] + [REPLAY_DAY]
    # Members that the quarantine waited for are replaced as well, not appended: a replay that was
    # stopped half-way and runs again then stores each of their rows once.
    quarantined = lake.read("quarantine", QUARANTINE)
    arrived = quarantined.join(members, "member_id", "left_semi").select("member_id")
    replaced = changed.union(arrived).distinct()
    redone = plans.silver_checkins(checkins.join(changed, "member_id", "left_semi"), members).select(*columns)
    recovered = plans.silver_checkins(quarantined.join(changed, "member_id", "left_anti"), members).select(*columns)
    redone = redone.unionByName(recovered)
    touched = stored.join(replaced, "member_id", "left_semi").select(REPLAY_DAY).union(redone.select(REPLAY_DAY)).distinct()
    days = [row[0].isoformat() for row in touched.collect()]
    rebuilt = (
        stored.join(touched, REPLAY_DAY, "left_semi")
        .join(replaced, "member_id", "left_anti")
        .select(*columns)
        .unionByName(redone)
        .checkpoint(eager=True)
    )
    lake.replace_partitions(rebuilt, target, REPLAY_DAY, days)
    still_unknown = quarantined.join(members.select("member_id"), "member_id", "left_anti").select(*quarantined.columns)
    still_unknown = still_unknown.checkpoint(eager=True)
    lake.write_and_commit(members, "silver", "members")
    lake.write_and_commit(still_unknown, "quarantine", QUARANTINE)
    final = spark.read.parquet(target)
    lake.commit("silver", REPLAY_TABLE, final.count())
    return final.select(*[c for c in checkins.columns], "join_date", REPLAY_DAY)


def late_member_replay(spark: SparkSession, raw_dir: str, lake: str, as_of=None) -> DataFrame:
    """Replay the quarantine of ``lake`` once the extract's full member feed has loaded.

    The lake must hold an earlier :func:`first_load_checkins`.
    """
    run = Run(spark, raw_dir, lake, as_of)
    return replay_late_members(run.lake, run.raw.checkins, run.members)

"""Data quality over the raw feed: audits, rule violations, quarantine, re-deliveries,
catalog and price checks, and clean-up of free-text fields."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberlake.functions import normalize_sku as normalize_sku_column
from memberlake.functions import parse_receipt_time
from memberlake.plans.silver import MIN_SILVER_PRICE, MIN_VISIT_MINUTES
from memberlake.sources.schemas import FACT_IDS, ID_COLUMNS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---- audits -----------------------------------------------------------------------
def table_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: Spark type, table rows and NULL count (empty strings are not NULL).

    One aggregation pass per table computes every column's NULL count at once.
    """
    frames = []
    for table, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(df.columns)],
        )
        stacked = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(field.name).alias("column_name"),
                        F.lit(field.dataType.simpleString()).alias("data_type"),
                        F.col(f"__null_{i}").alias("null_count"),
                    )
                    for i, field in enumerate(df.schema.fields)
                ]
            )
        )
        frames.append(
            counts.select(F.lit(table).alias("table_name"), F.col("__rows").alias("row_count"), stacked.alias("c")).select(
                "table_name", "c.column_name", "c.data_type", "row_count", "c.null_count"
            )
        )
    return _union(frames)


def _known(facts: DataFrame, members: DataFrame) -> DataFrame:
    """Facts with the member's ``join_date`` and a flag telling whether the member exists."""
    dim = members.select(F.col("member_id").alias("__key"), "join_date", F.lit(True).alias("__known"))
    return facts.join(dim, facts["member_id"] == dim["__key"], "left").drop("__key")


def quality_report(tables: dict[str, DataFrame], members: DataFrame) -> DataFrame:
    """Violations per raw table and rule; every listed rule appears, with 0 when clean.

    ``tables`` are the raw feed tables; ``members`` is the silver member table the
    facts are checked against.  Each table takes one pass for its row-level rules
    and one aggregation on its id for uniqueness.
    """
    frames = []
    for table, df in tables.items():
        key = F.col("member_id")
        rules: dict[str, Column] = {
            "key_not_null": key.isNull(),
            "key_positive": key <= 0,
        }
        source = df
        if table in FACT_IDS:
            source = _known(df, members)
            known = F.col("__known").isNotNull()
            rules["known_member"] = key.isNotNull() & (key > 0) & ~known
            rules["before_join"] = known & (F.to_date("timestamp") < F.col("join_date"))
        if table == "facility_usage":
            rules["short_visit"] = F.col("duration_mins").isNull() | (F.col("duration_mins") <= MIN_VISIT_MINUTES)
        if table == "retail":
            rules["price_not_positive"] = F.col("price").isNull() | (F.col("price") <= 0)
        if table == "members":
            rules["age_missing"] = F.col("age").isNull()
        row_rules = source.agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(test).alias(name) for name, test in rules.items()],
        )
        id_column = ID_COLUMNS[table]
        repeated = (
            df.where(F.col(id_column).isNotNull())
            .groupBy(id_column)
            .agg(F.count(F.lit(1)).alias("__n"))
            .where(F.col("__n") > 1)
            .agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("key_unique"))
        )
        names = list(rules) + ["key_unique"]
        combined = row_rules.withColumn("key_unique", repeated.select("key_unique").scalar())
        stacked = combined.select(
            F.lit(table).alias("table_name"),
            "rows",
            F.explode(F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("long").alias("violations")) for n in names])).alias("r"),
        )
        frames.append(stacked.select("table_name", "r.rule", "rows", "r.violations"))
    return _union(frames)


REJECT_REASONS = (
    "null_member",
    "bad_key",
    "unknown_member",
    "unknown_join_date",
    "before_join",
    "short_visit",
    "low_price",
)


def rejected_activity(facts: dict[str, DataFrame], members: DataFrame) -> DataFrame:
    """Raw activity rows silver drops, each with the first rule it breaks.

    Cancellations are judged only by the membership and date rules; picking the
    earliest request is not a rejection.
    """
    frames = []
    for table, df in facts.items():
        rows = _known(df, members)
        key = F.col("member_id")
        event_date = F.to_date("timestamp")
        reason = (
            F.when(key.isNull(), "null_member")
            .when(key <= 0, "bad_key")
            .when(F.col("__known").isNull(), "unknown_member")
            .when(F.col("join_date").isNull(), "unknown_join_date")
            .when(event_date < F.col("join_date"), "before_join")
        )
        if table == "facility_usage":
            short = F.col("duration_mins").isNull() | (F.col("duration_mins") <= MIN_VISIT_MINUTES)
            reason = reason.when(short, "short_visit")
        if table == "retail":
            cheap = F.col("price").isNull() | (F.col("price") <= MIN_SILVER_PRICE)
            reason = reason.when(cheap, "low_price")
        frames.append(
            rows.select(
                F.lit(table).alias("table_name"),
                F.col(FACT_IDS[table]).alias("source_id"),
                "member_id",
                event_date.alias("event_date"),
                reason.alias("reason"),
            ).where(F.col("reason").isNotNull())
        )
    return _union(frames)


def redelivered_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Ids delivered more than once, with the number of copies and whether all copies agree.

    Copies agree when all columns are equal (NULLs equal).  Rows are compared by a
    64-bit hash of their values and of which are NULL, so only ids and hashes are
    shuffled, and copies of one row are counted before.
    """
    frames = []
    for table, df in tables.items():
        id_column = ID_COLUMNS[table]
        whole_row = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
        versions = (
            df.where(F.col(id_column).isNotNull())
            .groupBy(F.col(id_column).alias("source_id"), whole_row.alias("__row"))
            .agg(F.count(F.lit(1)).alias("__n"))
        )
        grouped = (
            versions.groupBy("source_id")
            .agg(F.sum("__n").alias("copies"), F.count(F.lit(1)).alias("__versions"))
            .where(F.col("copies") > 1)
        )
        frames.append(
            grouped.select(
                F.lit(table).alias("table_name"),
                "source_id",
                "copies",
                (F.col("__versions") == 1).alias("identical"),
            )
        )
    return _union(frames)


# ---- catalog, prices and text -----------------------------------------------------------
def normalize_sku(retail: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per distinct raw till code: its canonical form, whether the catalog knows it, and its rows."""
    raw = retail.groupBy(F.col("sku").alias("raw_sku")).agg(F.count(F.lit(1)).alias("row_count"))
    normalised = raw.withColumn("sku", normalize_sku_column("raw_sku"))
    known = catalog.select(F.col("sku").alias("__catalog_sku")).distinct()
    joined = normalised.join(known, normalised["sku"] == known["__catalog_sku"], "left")
    return joined.select("raw_sku", "sku", F.col("__catalog_sku").isNotNull().alias("matched"), "row_count")


def parse_timestamps(retail: DataFrame) -> DataFrame:
    """Each sale's free-text receipt time parsed into a zone-free timestamp (NULL when unreadable)."""
    return retail.select("purchase_id", "receipt_time", parse_receipt_time("receipt_time").alias("receipt_ts"))


def price_mismatch_report(retail: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sales whose price is NULL, differs from the list price, or whose product is not in the catalog."""
    prices = catalog.select(F.col("product_name").alias("__product"), "list_price")
    joined = retail.join(prices, retail["product_name"] == prices["__product"], "left")
    mismatch = F.col("price").isNull() | F.col("list_price").isNull() | (F.col("price") != F.col("list_price"))
    return joined.where(mismatch).select(
        "purchase_id",
        "product_name",
        "price",
        "list_price",
        (F.col("price") - F.col("list_price")).cast("decimal(7,2)").alias("difference"),
    )


def category_revenue(retail: DataFrame, catalog: DataFrame) -> DataFrame:
    """Valid sales and revenue per catalog category, matching each sale by its normalised till code.

    ``retail`` holds silver (valid) sales.  Sales whose code matches no catalog entry
    (or has none) fall into a NULL category, so the categories add up to all revenue.
    Whether the catalog is broadcast is left to Spark's own size check.
    """
    codes = catalog.select(F.col("sku").alias("__sku"), "category")
    keyed = retail.select(normalize_sku_column("sku").alias("__code"), "price")
    joined = keyed.join(codes, keyed["__code"] == codes["__sku"], "left")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("price").cast("decimal(16,2)").alias("revenue")
    )

"""Loading jobs: clean the raw exports, append pageviews, merge orders and refunds, keep daily figures, publish tables.

All are restartable. Outputs are either replaced whole or written in
batches recorded in a log table only after the batch's data is committed, and
every batch write skips rows the target already holds, so a rerun or a restart
after a crash never stores a row twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Mapping

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storefront.functions import TimeRange, month_key
from storefront.operators.sequences import known_keys, parts_for
from storefront.sources import TABLE_SCHEMAS, read_table
from storefront.plans.storage import output_path, replace_catalog_table, replace_table
from storefront.streaming.jobs import latest_rows

SID = "website_session_id"
PID = "website_pageview_id"

STATS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("rows_read", T.LongType(), False),
        T.StructField("duplicates_dropped", T.LongType(), False),
        T.StructField("rows_quarantined", T.LongType(), False),
        T.StructField("rows_written", T.LongType(), False),
    ]
)


def _with_reason(name: str, df: DataFrame, raw: dict[str, DataFrame]) -> DataFrame:
    """Add ``reason``: why a row cannot be used, or NULL for a clean row."""
    if name == "website_pageviews":
        df = df.join(known_keys(raw["website_sessions"], SID), SID, "left")
        reason = F.when(F.col("pageview_url").isNull(), "null_url").when(
            F.col("_known").isNull(), "orphan_session"
        )
    elif name == "web_orders":
        df = df.join(known_keys(raw["website_sessions"], SID), SID, "left")
        reason = F.when(F.col("_known").isNull(), "orphan_session")
    elif name == "order_items":
        df = df.join(known_keys(raw["web_orders"], "order_id"), "order_id", "left")
        reason = F.when(F.col("_known").isNull(), "orphan_order")
    elif name == "order_item_refunds":
        df = df.join(known_keys(raw["order_items"], "order_item_id"), "order_item_id", "left")
        reason = F.when(F.col("_known").isNull(), "orphan_item")
    else:
        return df.withColumn("reason", F.lit(None).cast("string"))
    return df.withColumn("reason", reason).drop("_known")


def load_clickstream(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Read, check, de-duplicate and validate the six exports; write clean and quarantined rows.

    Writes ``clean/<table>`` (original columns, unchanged) and
    ``quarantine/<table>`` (original columns plus ``reason``) under
    ``output_dir``, replacing earlier runs, and returns per-table counts.
    A schema mismatch in any export fails before anything is written.
    """
    raw = {name: read_table(spark, source_dir, name) for name in TABLE_SCHEMAS}
    stats = []
    for name, df in raw.items():
        cols = df.columns
        labelled = _with_reason(name, df.distinct(), raw).select(*cols, "reason").persist(StorageLevel.DISK_ONLY)
        clean = replace_table(
            labelled.filter(F.col("reason").isNull()).select(*cols), f"{output_dir}/clean/{name}"
        )
        quarantined = replace_table(
            labelled.filter(F.col("reason").isNotNull()), f"{output_dir}/quarantine/{name}"
        )
        labelled.unpersist()
        read, written, held = df.count(), clean.count(), quarantined.count()
        stats.append((name, read, read - written - held, held, written))
    return replace_table(spark.createDataFrame(stats, STATS_SCHEMA).coalesce(1), f"{output_dir}/_stats")


def load_clickstream_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """``load_clickstream`` into the shared folder."""
    return load_clickstream(spark, source_dir, output_path(spark, "load_clickstream"))


# Incremental pageview load

_MONTH = "load_month"
_PAGEVIEW_TARGET = T.StructType(
    list(TABLE_SCHEMAS["website_pageviews"].fields) + [T.StructField(_MONTH, T.StringType())]
)


def _path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable Parquet dataset exists at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def _ledger(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A ledger table; empty when nothing was appended yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _loaded_batches(spark: SparkSession, log_path: str) -> set:
    if not _path_exists(spark, log_path):
        return set()
    return {r[0] for r in spark.read.parquet(log_path).select("batch").distinct().collect()}


def _record_batches(spark: SparkSession, log_path: str, batches: list[tuple[str, int]]) -> None:
    """Append the names of committed batches to the batch log (rows -1 when not counted)."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    entry = spark.createDataFrame(
        [(b, n, now) for b, n in batches], "batch STRING, rows LONG, loaded_at TIMESTAMP_NTZ"
    )
    entry.coalesce(1).write.mode("append").parquet(log_path)


def pageview_months(pageviews: DataFrame) -> dict[str, dt.datetime]:
    """The calendar months of the pageviews, in order (at most twelve per year), with each one's last view."""
    months = pageviews.groupBy(month_key("created_at").alias("m")).agg(F.max("created_at").alias("last"))
    return {r.m: r.last for r in sorted(months.collect()) if r.m}


def month_range(month: str) -> TimeRange:
    """The half-open time range of a 'yyyy-MM' month.

    A range on the raw timestamp reaches the Parquet scan, so a time-ordered
    export skips the row groups of other months.
    """
    year, mon = (int(x) for x in month.split("-"))
    nxt = f"{year + 1:04d}-01" if mon == 12 else f"{year:04d}-{mon + 1:02d}"
    return TimeRange.half_open(f"{month}-01", f"{nxt}-01")


def load_pageview_month(
    spark: SparkSession, pageviews: DataFrame, target_dir: str, month: str, closed: bool = True
) -> None:
    """Append the month's pageviews whose id the target does not hold yet, then record the month if ``closed``.

    Copies of an id are equal in every column, so they share a month: the
    anti-join only needs the target's partition of that month.
    """
    data = f"{target_dir}/data"
    batch = pageviews.filter(month_range(month).contains("created_at")).dropDuplicates([PID])
    held = _ledger(spark, data, _PAGEVIEW_TARGET).filter(F.col(_MONTH) == month).select(PID)
    batch = batch.join(held, PID, "left_anti")
    batch.withColumn(_MONTH, F.lit(month)).write.mode("append").partitionBy(_MONTH).parquet(data)
    if closed:
        _record_batches(spark, f"{target_dir}/_batches", [(month, -1)])


# Pageviews may be logged up to this many days after they happened.
LATE_DAYS = 7


def incremental_pageview_load(
    spark: SparkSession,
    pageviews: DataFrame,
    target_dir: str,
    max_batches: int | None = None,
    late_days: int = LATE_DAYS,
    months: dict[str, dt.datetime] | None = None,
) -> list[str]:
    """Load every month not yet recorded, in month order; stop after ``max_batches`` if given.

    A month is recorded once the newest pageview is ``late_days`` past its end. Until
    then each run loads what has arrived for it since. ``months`` may pass on the
    result of ``pageview_months`` to save a scan.
    """
    months = pageview_months(pageviews) if months is None else months
    newest = max(months.values(), default=None)
    done = _loaded_batches(spark, f"{target_dir}/_batches")
    loaded = []
    for month in months:
        if month in done:
            continue
        if max_batches is not None and len(loaded) >= max_batches:
            break
        end = dt.datetime.fromisoformat(month_range(month).hi)
        load_pageview_month(spark, pageviews, target_dir, month, newest >= end + dt.timedelta(days=late_days))
        loaded.append(month)
    return loaded


def pageview_target(spark: SparkSession, target_dir: str) -> DataFrame:
    """The loaded pageviews, in the export's columns."""
    cols = [f.name for f in TABLE_SCHEMAS["website_pageviews"].fields]
    return spark.read.parquet(f"{target_dir}/data").select(*cols)


def incremental_pageview_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load half the months, stop, resume, then reload one loaded month; return the target."""
    pageviews = read_table(spark, source_dir, "website_pageviews")
    target = output_path(spark, "incremental_pageview_load", uuid.uuid4().hex)
    months = pageview_months(pageviews)
    incremental_pageview_load(spark, pageviews, target, max_batches=len(months) // 2, months=months)
    incremental_pageview_load(spark, pageviews, target, months=months)
    if months:
        load_pageview_month(spark, pageviews, target, min(months))
    return pageview_target(spark, target)


# Order and refund merge

_MONTH_OF_ORDER = "order_month"
_ORDER_LEDGER = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("price_usd", T.DecimalType(12, 2)),
        T.StructField(_MONTH_OF_ORDER, T.StringType()),
    ]
)
_REFUND_LEDGER = T.StructType(
    [
        T.StructField("order_item_refund_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("order_item_id", T.LongType()),
        T.StructField("refund_amount_usd", T.DecimalType(12, 2)),
        T.StructField("refund_date", T.DateType()),
        T.StructField(_MONTH_OF_ORDER, T.StringType()),
    ]
)
_WAITING_LEDGER = T.StructType([f for f in _REFUND_LEDGER.fields if f.name != _MONTH_OF_ORDER])


def _days(orders: DataFrame, refunds: DataFrame) -> list[dt.date]:
    """Calendar days with orders or refunds, in order (one per day of history)."""
    d = orders.select(F.to_date("created_at").alias("d")).union(
        refunds.select(F.to_date("created_at").alias("d"))
    ).distinct()
    return sorted(r.d for r in d.collect())


def _months_between(lo: dt.date, hi: dt.date) -> list[str]:
    """The 'yyyy-MM' months of the days from ``lo`` up to but excluding ``hi``."""
    months, y, m = [], lo.year, lo.month
    last = hi - dt.timedelta(days=1)
    while (y, m) <= (last.year, last.month):
        months.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return months


# Most refund rows a merge broadcasts to find their orders in the ledger
# (about 60 bytes each); a larger batch joins by a shuffle instead.
MAX_BROADCAST_REFUNDS = 1_000_000


def _broadcast_if_few(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The planner sizes a filtered scan by its whole files, so a day's few
    refunds would otherwise be joined by shuffling the entire orders ledger.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def merge_order_days(
    spark: SparkSession, orders: DataFrame, refunds: DataFrame, target_dir: str, days: list[dt.date]
) -> None:
    """Merge the orders and refunds of the days from ``min(days)`` to ``max(days)`` by ``order_id``.

    New orders and refund rows go into append-only ledgers, skipping ids they
    already hold, partitioned by the order's month. Then only the order months
    the batch touched are recomputed from the ledgers and overwritten, so a
    rerun recomputes the same rows and changes nothing. Refunds arrive days to
    weeks after the sale, so a daily merge touches the latest month or two.
    A refund whose order is not there yet waits in a ledger of its own until the
    order's day is merged.
    """
    if not days:
        return
    orders_ledger = f"{target_dir}/ledger_orders"
    refunds_ledger = f"{target_dir}/ledger_refunds"
    waiting_ledger = f"{target_dir}/ledger_waiting"
    table = f"{target_dir}/orders"
    lo, hi = min(days), max(days) + dt.timedelta(days=1)
    in_range = (F.col("created_at") >= F.lit(lo).cast("timestamp_ntz")) & (
        F.col("created_at") < F.lit(hi).cast("timestamp_ntz")
    )
    range_months = _months_between(lo, hi)

    new_orders = orders.filter(in_range).select(
        "order_id", "price_usd", month_key("created_at").alias(_MONTH_OF_ORDER)
    )
    held = _ledger(spark, orders_ledger, _ORDER_LEDGER).filter(F.col(_MONTH_OF_ORDER).isin(*range_months))
    new_orders = new_orders.join(held.select("order_id"), "order_id", "left_anti")
    new_orders.write.mode("append").partitionBy(_MONTH_OF_ORDER).parquet(orders_ledger)

    known = _ledger(spark, orders_ledger, _ORDER_LEDGER).select("order_id", _MONTH_OF_ORDER)
    range_refunds = refunds.filter(in_range).select(
        "order_item_refund_id",
        "order_id",
        "order_item_id",
        "refund_amount_usd",
        F.to_date("created_at").alias("refund_date"),
    )
    found = _broadcast_if_few(range_refunds, MAX_BROADCAST_REFUNDS).join(known, "order_id", "inner")
    waiting = _ledger(spark, waiting_ledger, _WAITING_LEDGER)
    # Waiting refunds whose order came in this range, read from the source so that a rerun finds them again.
    range_orders = orders.filter(in_range).select("order_id", month_key("created_at").alias(_MONTH_OF_ORDER)).distinct()
    now_known = waiting.join(range_refunds.select("order_item_refund_id"), "order_item_refund_id", "left_anti").join(
        range_orders, "order_id"
    )
    matched = found.unionByName(now_known)
    # The order months of the range's refunds (at most one per month of history).
    # A refund id already held has the same order, hence the same month, so
    # the check for held ids reads only those ledger partitions. The months
    # come from the source, so a rerun after a crash finds them again.
    refund_months = sorted(r[0] for r in matched.select(_MONTH_OF_ORDER).distinct().collect())
    held = _ledger(spark, refunds_ledger, _REFUND_LEDGER).filter(F.col(_MONTH_OF_ORDER).isin(*refund_months))
    new_refunds = matched.join(
        held.select("order_item_refund_id"), "order_item_refund_id", "left_anti"
    ).select(*[f.name for f in _REFUND_LEDGER.fields])
    new_refunds.write.mode("append").partitionBy(_MONTH_OF_ORDER).parquet(refunds_ledger)
    early = range_refunds.join(found.select("order_item_refund_id"), "order_item_refund_id", "left_anti").join(
        waiting.select("order_item_refund_id"), "order_item_refund_id", "left_anti"
    )
    early.select(*_WAITING_LEDGER.names).write.mode("append").parquet(waiting_ledger)

    # Order months whose rows change: the range's own months (new orders) and
    # the months of the orders its refunds belong to.
    touched = sorted(set(range_months) | set(refund_months))
    scope = F.col(_MONTH_OF_ORDER).isin(*touched)
    base = _ledger(spark, orders_ledger, _ORDER_LEDGER).filter(scope)
    per_order = (
        _ledger(spark, refunds_ledger, _REFUND_LEDGER)
        .filter(scope)
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("refunds"),
            F.countDistinct("order_item_id").alias("refunded_items"),
            F.sum("refund_amount_usd").alias("refunded_sum"),
        )
    )
    base = base.join(per_order, "order_id", "left")
    refunded = F.coalesce(F.col("refunded_sum"), F.lit(0)).cast("decimal(22,2)")
    rows = base.select(
        "order_id",
        "price_usd",
        F.coalesce(F.col("refunds"), F.lit(0)).cast("bigint").alias("refunds"),
        F.coalesce(F.col("refunded_items"), F.lit(0)).cast("bigint").alias("refunded_items"),
        refunded.alias("refunded_usd"),
        (F.col("price_usd") - refunded).alias("net_revenue_usd"),
        _MONTH_OF_ORDER,
    )
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(_MONTH_OF_ORDER)
        .parquet(table)
    )
    _record_batches(spark, f"{target_dir}/_days", [(d.isoformat(), 0) for d in days])


def order_refund_upsert(
    spark: SparkSession,
    orders: DataFrame,
    refunds: DataFrame,
    target_dir: str,
    max_days: int | None = None,
    days_per_merge: int = 1,
) -> list[dt.date]:
    """Merge every day not yet recorded, in day order, ``days_per_merge`` days per merge.

    Merging several pending days at once gives the same table as merging them
    one by one, which lets a restart catch up quickly. Stops after
    ``max_days`` days if given; returns the days merged.
    """
    done = _loaded_batches(spark, f"{target_dir}/_days")
    pending = [d for d in _days(orders, refunds) if d.isoformat() not in done]
    if max_days is not None:
        pending = pending[:max_days]
    for i in range(0, len(pending), max(1, days_per_merge)):
        merge_order_days(spark, orders, refunds, target_dir, pending[i : i + days_per_merge])
    return pending


def order_table(spark: SparkSession, target_dir: str) -> DataFrame:
    return spark.read.parquet(f"{target_dir}/orders").drop(_MONTH_OF_ORDER)


def order_refund_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge three days one at a time, stop, catch up the rest, rerun one day; return the table."""
    orders = read_table(spark, source_dir, "web_orders")
    refunds = read_table(spark, source_dir, "order_item_refunds")
    target = output_path(spark, "order_refund_upsert", uuid.uuid4().hex)
    merged = order_refund_upsert(spark, orders, refunds, target, max_days=3)
    order_refund_upsert(spark, orders, refunds, target, days_per_merge=400)
    if merged:
        merge_order_days(spark, orders, refunds, target, merged[1:2])
    if not _path_exists(spark, f"{target}/orders"):
        return spark.createDataFrame([], _ORDER_TABLE_SCHEMA)
    return order_table(spark, target)


_ORDER_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("price_usd", T.DecimalType(12, 2)),
        T.StructField("refunds", T.LongType()),
        T.StructField("refunded_items", T.LongType()),
        T.StructField("refunded_usd", T.DecimalType(22, 2)),
        T.StructField("net_revenue_usd", T.DecimalType(23, 2)),
    ]
)


# Daily figures

KPI_SCHEMA = T.StructType(
    [
        T.StructField("kpi_date", T.DateType()),
        T.StructField("sessions", T.LongType()),
        T.StructField("visitors", T.LongType()),
        T.StructField("pageviews", T.LongType()),
        T.StructField("orders", T.LongType()),
        T.StructField("revenue_usd", T.DecimalType(22, 2)),
        T.StructField("refunds_usd", T.DecimalType(22, 2)),
    ]
)
# What the daily figures need of each export: an id to count once, and an amount.
_KPI_COLUMNS = {
    "website_sessions": ("user_id", None),
    "website_pageviews": (PID, None),
    "web_orders": ("order_id", "price_usd"),
    "order_item_refunds": ("order_item_refund_id", "refund_amount_usd"),
}
_KPI_LEDGER = T.StructType(
    [
        T.StructField("kpi_date", T.DateType()),
        T.StructField("export", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("kpi_month", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def _daily_figures(ledger: DataFrame) -> DataFrame:
    """The figures of every date in the ledger. Ids are counted once each, rows and amounts as they are."""
    # One row per distinct id first, so that a busy day is spread over all tasks. Few ids repeat, so rows are
    # dealt out before they are grouped: a group per id of a whole file would fill the memory of the task that reads it.
    dealt = ledger.repartition(parts_for(ledger), "kpi_date", "export", "id")
    per_id = dealt.groupBy("kpi_date", "export", "id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount")
    )

    def total(value: Column, export: str, otherwise: object = 0) -> Column:
        return F.coalesce(F.sum(F.when(F.col("export") == export, value)), F.lit(otherwise))

    one = F.lit(1)
    return per_id.groupBy("kpi_date").agg(
        total(F.col("rows"), "website_sessions").alias("sessions"),
        total(one, "website_sessions").cast("bigint").alias("visitors"),
        total(one, "website_pageviews").cast("bigint").alias("pageviews"),
        total(F.col("rows"), "web_orders").alias("orders"),
        total(F.col("amount"), "web_orders").cast("decimal(22,2)").alias("revenue_usd"),
        total(F.col("amount"), "order_item_refunds").cast("decimal(22,2)").alias("refunds_usd"),
    )


def refresh_daily_kpis(spark: SparkSession, exports: Mapping[str, DataFrame], target_dir: str, batch_id: int) -> None:
    """Take in one batch of new rows and bring the dates that they touch up to date.

    The few columns needed are kept in a ledger, in a part of the batch's own, which a
    rerun replaces. Only the touched dates are computed again, from the ledger's months that
    hold them, and logged as the batch's result; the table is each date's latest row.
    """
    rows = None
    for name, (key, amount) in _KPI_COLUMNS.items():
        part = exports[name].select(
            F.to_date("created_at").alias("kpi_date"),
            F.lit(name).alias("export"),
            F.col(key).alias("id"),
            (F.col(amount) if amount else F.lit(None)).cast("decimal(12,2)").alias("amount"),
            month_key("created_at").alias("kpi_month"),
            F.lit(batch_id).cast("long").alias("batch_id"),
        )
        rows = part if rows is None else rows.unionByName(part)
    ledger_dir = f"{target_dir}/ledger"
    replace_parts = {"partitionOverwriteMode": "dynamic"}
    rows.write.mode("overwrite").options(**replace_parts).partitionBy("batch_id", "kpi_month").parquet(ledger_dir)
    ledger = _ledger(spark, ledger_dir, _KPI_LEDGER)
    # At most one date per day of history.
    own = ledger.filter(F.col("batch_id") == batch_id).select("kpi_date", "kpi_month").distinct().collect()
    months, dates = sorted({r.kpi_month for r in own}), sorted({r.kpi_date for r in own})
    touched = ledger.filter(F.col("kpi_month").isin(*months) & F.col("kpi_date").isin(*dates))
    figures = _daily_figures(touched).withColumn("batch_id", F.lit(batch_id).cast("long"))
    figures.write.mode("overwrite").options(**replace_parts).partitionBy("batch_id").parquet(f"{target_dir}/daily")
    _record_batches(spark, f"{target_dir}/_batches", [(str(batch_id), -1)])


def take_in_batches(
    spark: SparkSession, batches: Iterable[Mapping[str, DataFrame]], target_dir: str, max_batches: int | None = None
) -> list[int]:
    """Refresh the daily figures with each batch not yet taken in, in order; stop after ``max_batches`` if given."""
    done, taken = _loaded_batches(spark, f"{target_dir}/_batches"), []
    for batch_id, exports in enumerate(batches):
        if len(taken) == max_batches:
            break
        if str(batch_id) not in done:
            refresh_daily_kpis(spark, exports, target_dir, batch_id)
            taken.append(batch_id)
    return taken


def daily_kpis(spark: SparkSession, target_dir: str) -> DataFrame:
    """The current daily table."""
    return latest_rows(spark, f"{target_dir}/daily", KPI_SCHEMA, ["kpi_date"])


# Catalog tables

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("column_count", T.IntegerType()),
        T.StructField("first_created_at", T.TimestampNTZType()),
        T.StructField("last_created_at", T.TimestampNTZType()),
    ]
)


def publish_catalog_tables(spark: SparkSession, source_dir: str, database: str = "storefront") -> DataFrame:
    """Publish the six exports as tables of one catalog database and describe what can be read back.

    Every export is checked before the first table is written. Publishing again replaces the tables.
    """
    exports = {name: read_table(spark, source_dir, name) for name in TABLE_SCHEMAS}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    rows = []
    for name, df in exports.items():
        published = replace_catalog_table(df, database, name)
        count, first, last = published.agg(F.count(F.lit(1)), F.min("created_at"), F.max("created_at")).first()
        rows.append((name, count, len(published.columns), first, last))
    return spark.createDataFrame(rows, CATALOG_SCHEMA)

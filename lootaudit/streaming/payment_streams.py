"""Structured Streaming jobs over the payment feed.

The feed is a folder (or file) of Parquet payment rows read in arrival
order.  Every job keeps its progress and state in a checkpoint folder, so a
stopped job resumes where it left off and replays an unfinished micro-batch.

Late rows, however late, must still count, so no watermark drops them.
Aggregating jobs therefore run in update mode and write each micro-batch's
changed groups to ``<target>/updates/batch=<id>``.  Replaying a batch
overwrites exactly its own folder, and :func:`read_upserts` takes, per
group, the value from the latest batch: the merge happens on read, and no
stored row is ever rewritten.

Seen rows and running totals are kept in a RocksDB state store: on the executors'
disks, with its changes saved to the checkpoint folder, so they may outgrow memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from lootaudit import vocabulary as V
from lootaudit.functions.timeparts import epoch_micros, hour_start
from lootaudit.operators.features import shared_device_flags
from lootaudit.schemas import SCHEMAS


def payment_feed(spark: SparkSession, source: str, files_per_trigger: int = 1_000) -> DataFrame:
    """The payment rows at ``source``, a Parquet file or a folder of them, as a stream.

    Files are taken in arrival order, up to ``files_per_trigger`` per micro-batch.
    """
    # As a pattern, the path may name a single file; a plain path must be a folder.
    parent, name = source.rstrip("/").rsplit("/", 1)
    reader = spark.readStream.schema(SCHEMAS["payments"]).option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{parent}/{{{name}}}")


def feed_run(spark: SparkSession, source: str, target: str) -> str:
    """The folder under ``target`` where a job over ``source`` goes on.

    New files continue the last run.  A file that was rewritten since, or is gone,
    makes its counts wrong, and the stream itself would not notice: then a new run
    starts from nothing.  Earlier runs stay as they are.
    """
    now = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(source)
    now = now.select("path", "modificationTime", "length")
    number = 0
    while True:
        files = f"{target}/run={number}/files"
        try:
            seen = spark.read.parquet(files)
        except AnalysisException:
            break
        if seen.join(now, seen.columns, "left_anti").isEmpty():
            break
        number += 1
    now.write.mode("append").parquet(files)
    return f"{target}/run={number}"


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(spark: SparkSession, writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop."""
    before = spark.conf.get(_STATE_STORE, None)
    # A query takes the session's settings along when it starts; others keep their own.
    spark.conf.set(_STATE_STORE, _ROCKS_DB)
    try:
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(_STATE_STORE, before) if before else spark.conf.unset(_STATE_STORE)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _upsert_writer(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/updates/batch={batch_id}")

    return write


def read_upserts(spark: SparkSession, target: str, keys: list[str], columns: list[str]) -> DataFrame:
    """Current value of every group: its row from the latest micro-batch."""
    updates = spark.read.parquet(f"{target}/updates")
    value = F.struct(*[F.col(c) for c in columns])
    if not keys:
        return updates.agg(F.max_by(value, "batch").alias("_v")).select("_v.*")
    return updates.groupBy(*keys).agg(F.max_by(value, "batch").alias("_v")).select(*keys, "_v.*")


def payment_stream_ingest(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Append the feed to a stored table, each distinct row exactly once.

    Rows equal in every column are stored once (streaming de-duplication
    keeps the seen rows as state, so late repeats are caught too).  The
    Parquet file sink commits each micro-batch atomically in its log, so a
    restart neither loses nor duplicates rows.
    """
    target = feed_run(spark, source, target)
    feed = payment_feed(spark, source).dropDuplicates()
    writer = feed.writeStream.format("parquet").option("path", f"{target}/table").outputMode("append")
    _run(spark, writer, f"{target}/_checkpoint")
    return spark.read.parquet(f"{target}/table")


def hourly_revenue_stream(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Running payment count, gross and refunded revenue per wall-clock hour."""
    target = feed_run(spark, source, target)
    feed = payment_feed(spark, source).dropDuplicates().where(F.col("payment_time").isNotNull())
    amt = F.col("amount")
    agg = feed.groupBy(hour_start("payment_time").alias("window_start")).agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum(amt).alias("gross_amount"),
        F.sum(F.when(F.col("is_refunded"), amt)).alias("refunded_amount"),
    )
    writer = agg.writeStream.outputMode("update").foreachBatch(_upsert_writer(target))
    _run(spark, writer, f"{target}/_checkpoint")
    out = read_upserts(spark, target, ["window_start"], ["payment_count", "gross_amount", "refunded_amount"])
    return out.select(
        "window_start",
        F.col("payment_count").cast("bigint"),
        F.col("gross_amount").cast("bigint"),
        F.col("refunded_amount").cast("bigint"),
    )


_HOUR_MS = 3_600_000


class _NightWindow(StatefulProcessor):
    """One user's payments in one hour: seen rows, totals, and a timer that closes the window."""

    def __init__(self, grace_ms: int):
        self._grace_ms = grace_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._total = handle.getValueState("total", "payment_count bigint, amount bigint, closed boolean")
        self._seen = handle.getMapState("seen", "digest string", "seen boolean")

    def _window(self, key: tuple) -> Row:
        start = datetime.fromtimestamp(key[0] * 3_600, UTC).replace(tzinfo=None)
        return Row(window_start=start, user_id=key[1], **dict(zip(("payment_count", "amount", "closed"), self._total.get(), strict=True)))

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        close = (key[0] + 1) * _HOUR_MS + self._grace_ms
        known = self._total.get() if self._total.exists() else None
        # The watermark tells how far the feed has come; a window that begins later than
        # its own end was never open, so it starts out closed.
        count, amount, closed = known or (0, None, timerValues.getCurrentWatermarkInMs() >= close)
        changed = False
        for row in rows:
            if not self._seen.containsKey((row.digest,)):
                self._seen.updateValue((row.digest,), (True,))
                count, changed = count + 1, True
                if row.amount is not None:
                    amount = (amount or 0) + row.amount
        if changed:
            self._total.update((count, amount, closed))
            if known is None and not closed:
                self._handle.registerTimer(close)
            yield self._window(key)

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        count, amount, _ = self._total.get()
        self._total.update((count, amount, True))
        yield self._window(key)

    def close(self) -> None:
        pass


def _hours(micros: Column) -> Column:
    return F.floor(micros / F.lit(3_600_000_000)).cast("bigint")


def night_windows(spark: SparkSession, target: str) -> DataFrame:
    """The night windows stored so far in a monitor's run folder, also while it runs.

    ``closed`` tells whether the feed has passed the window's end; a late payment still
    changes the amounts of a closed window.
    """
    columns = ["payment_count", "amount", "closed"]
    updates = spark.read.schema("window_start timestamp_ntz, user_id bigint, payment_count bigint, amount bigint, closed boolean, batch bigint").parquet(f"{target}/updates")
    # A window may be written twice in one batch: as it changes, then as it closes.
    latest = F.max_by(F.struct(*columns), F.struct("batch", "closed"))
    return updates.groupBy("window_start", "user_id").agg(latest.alias("_v")).select("window_start", "user_id", "_v.*")


def night_payment_monitor(
    spark: SparkSession,
    source: str,
    links: DataFrame,
    target: str,
    hours=(2, 5),
    min_accounts: int = V.SHARED_DEVICE_MIN_ACCOUNTS,
    grace_minutes: int = 60,
    until: str = V.PERIOD_END,
    files_per_trigger: int = 1_000,
) -> DataFrame:
    """Night payments of suspect shared-device accounts per user and hour.

    The suspect accounts are found and stored once, before the feed is read.  A window
    appears as soon as it has payments and is marked closed once the feed has come
    ``grace_minutes`` past its end (see :func:`night_windows`).  Payments of a closed
    window still count and correct it, however late they are.

    The clock of the feed is the latest payment time seen.  Times from ``until`` on do
    not move it, so that a single wrong date closes no window early.
    """
    target = feed_run(spark, source, target)
    lo, hi = hours
    flags = shared_device_flags(links, min_accounts).where(F.col("device_flag") == V.SUSPECT)
    flags.select("user_id").write.mode("overwrite").parquet(f"{target}/suspects")
    suspects = spark.read.parquet(f"{target}/suspects")

    micros = epoch_micros("payment_time")
    usual = F.col("payment_time") < F.lit(until).cast("timestamp_ntz")
    clock = F.timestamp_micros(F.when(usual, micros).otherwise(F.lit(0).cast("bigint")))
    feed = payment_feed(spark, source, files_per_trigger)
    ahead = _hours(micros) - F.when(usual, _hours(micros)).otherwise(F.lit(0))
    timed = feed.withColumns({"clock": clock, "ahead": ahead}).withWatermark("clock", "0 seconds")
    # The hour is read off the clock, which keeps this filter behind it: the clock must
    # see the payments of the day too.
    hour = _hours(F.unix_micros("clock")) + F.col("ahead")
    timed = timed.withColumn("hour", hour).where(F.col("user_id").isNotNull() & F.pmod("hour", F.lit(24)).between(lo, hi))
    # Without the clock column no row counts as late, so none is dropped.
    digest = F.sha2(F.to_json(F.struct(*feed.columns), {"ignoreNullFields": "false"}), 256)
    kept = timed.join(suspects, "user_id", "left_semi").select(
        "hour", "user_id", F.col("amount").cast("bigint").alias("amount"), digest.alias("digest")
    )
    windows = kept.groupBy("hour", "user_id").transformWithState(
        _NightWindow(grace_minutes * 60_000),
        "window_start timestamp_ntz, user_id bigint, payment_count bigint, amount bigint, closed boolean",
        "Update",
        "EventTime",
    )
    writer = windows.writeStream.outputMode("update").foreachBatch(_upsert_writer(target))
    _run(spark, writer, f"{target}/_checkpoint")
    return night_windows(spark, target).drop("closed")


QUALITY_CHECKS = (
    "orphan_rows",
    "invalid_amount",
    "out_of_period",
    "refund_before_payment",
    "refund_missing_time",
    "null_payment_time",
    "null_amount",
)


def stream_quality_counts(
    spark: SparkSession,
    source: str,
    users: DataFrame,
    target: str,
    start: str = V.PERIOD_START,
    end: str = V.PERIOD_END,
) -> DataFrame:
    """Running counts of bad payment rows as the feed streams in.

    Every row counts, repeats included; the final counts equal the same
    checks on the table at rest.
    """
    target = feed_run(spark, source, target)
    known = users.select("user_id").where(F.col("user_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    feed = payment_feed(spark, source).join(known, "user_id", "left")
    t = F.col("payment_time")
    lo = F.to_timestamp_ntz(F.lit(f"{start} 00:00:00"))
    hi = F.to_timestamp_ntz(F.lit(f"{end} 00:00:00"))
    conds = {
        "orphan_rows": F.col("_known").isNull(),
        "invalid_amount": F.col("amount") <= 0,
        "out_of_period": (t < lo) | (t >= hi),
        "refund_before_payment": F.col("is_refunded") & (F.col("refund_time") < t),
        "refund_missing_time": F.col("is_refunded") & F.col("refund_time").isNull(),
        "null_payment_time": t.isNull(),
        "null_amount": F.col("amount").isNull(),
    }
    agg = feed.agg(
        F.count(F.lit(1)).alias("rows_seen"),
        *[F.count(F.when(conds[c], 1)).alias(c) for c in QUALITY_CHECKS],
    )
    writer = agg.writeStream.outputMode("update").foreachBatch(_upsert_writer(target))
    _run(spark, writer, f"{target}/_checkpoint")
    wide = read_upserts(spark, target, [], ["rows_seen", *QUALITY_CHECKS])
    rows = F.array(
        *[F.struct(F.lit(c).alias("check_name"), F.col(c).alias("violation_count")) for c in QUALITY_CHECKS]
    )
    return wide.select(F.explode(rows).alias("r"), "rows_seen").select(
        "r.check_name",
        F.col("r.violation_count").cast("bigint").alias("violation_count"),
        F.col("rows_seen").cast("bigint"),
    )

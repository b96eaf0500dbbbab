"""Running totals per payee and program year as payments arrive: who passed the payment limit, and with which payment.

Every micro-batch stores its payments and their sums by day. Day sums add up
whatever the order of arrival, so a row counts on its own date however late it
comes, and a payee with very many payments costs one row for each day. After
each batch the payees it touched are reported as they stand. The exact payment
is found when the result is read: only the days on which the limit can have
been passed are looked at row by row.

Restarts lose and repeat nothing: Structured Streaming sends an unfinished batch
again under its number, and a commit record decides which attempt counts.
Every ``SNAPSHOT_BATCHES`` batches the day sums are merged, so a batch opens a
bounded number of folders however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from furrow.operators.ingest import type_payments
from furrow.operators.summaries import MONEY_SCALE
from furrow.sources.commits import commit_batch, committed_folder, read_committed
from furrow.sources.storage import spread_scan

PAYMENT_LIMIT = 125_000
SNAPSHOT_BATCHES = 50
MONEY = f"decimal(38,{MONEY_SCALE})"
PAYEE = ["payee_name_clean", "accounting_program_year"]
DAY = [*PAYEE, "payment_date"]
SUMS = ["total", "received", "n"]  # received leaves out what was paid back
PAYMENT_SCHEMA = f"source_row long, payee_name_clean string, accounting_program_year string, payment_date date, amount {MONEY}"
DAY_SCHEMA = f"payee_name_clean string, accounting_program_year string, payment_date date, total {MONEY}, received {MONEY}, n long"


def limited_payments(raw: DataFrame) -> DataFrame:
    """The payments that count: those with a payee, program year, date and amount."""
    typed = F.struct(
        F.upper("formatted_payee_name").alias(PAYEE[0]), "accounting_program_year", "payment_date", F.col("amount").try_cast(MONEY).alias("amount")
    )
    # As a generated row the cells are parsed once, not again for the filter.
    return type_payments(raw).select("source_row", F.inline(F.array(typed))).dropna(subset=[*DAY, "amount"])


def _add_up(days: DataFrame) -> DataFrame:
    return days.groupBy(*DAY).agg(*[F.sum(c).alias(c) for c in SUMS])


def standings(days: DataFrame, limit: float) -> DataFrame:
    """Every day of every payee with ``before``, the total before it, ``all_total``, ``all_n`` and ``sure_day``.

    ``sure_day`` is the first day that ends above the limit. The windows run over
    one row for each day of a payee.
    """
    payee = Window.partitionBy(*PAYEE)
    so_far = F.sum("total").over(payee.orderBy("payment_date")).cast(MONEY)
    summed = _add_up(days).withColumns({
        "before": (so_far - F.col("total")).cast(MONEY), "all_total": F.sum("total").over(payee).cast(MONEY), "all_n": F.sum("n").over(payee),
    })
    ends_above = F.col("before") + F.col("total") > F.lit(limit)
    return summed.withColumn("sure_day", F.min(F.when(ends_above, F.col("payment_date"))).over(payee))


def crossings(payments: DataFrame, days: DataFrame, limit: float) -> DataFrame:
    """The payment with which each payee first passed the limit, by date and then ``source_row``."""
    sure: Column = F.coalesce(F.col("payment_date") <= F.col("sure_day"), F.lit(True))
    possible = standings(days, limit).where((F.col("before") + F.col("received") > F.lit(limit)) & sure)
    rows = payments.join(possible.select(*DAY, "before", "all_total", "all_n"), DAY)
    running = F.col("before") + F.sum("amount").over(Window.partitionBy(*DAY).orderBy("source_row").rowsBetween(Window.unboundedPreceding, 0))
    above = rows.withColumn("running", running).where(F.col("running") > F.lit(limit))
    first = above.groupBy(*PAYEE).agg(F.min(F.struct("payment_date", "source_row", "all_total", "all_n")).alias("first"))
    return first.select(
        *PAYEE, F.col("first.payment_date").alias("crossed_on"), F.col("first.source_row").alias("crossing_source_row"),
        F.col("first.all_total").cast("double").alias("total_amount"), F.col("first.all_n").alias("payment_count"),
    )


class LimitWatcher:
    """The ``foreachBatch`` function of the stream; ``out_dir`` receives tables of committed batches.

    ``payments`` and ``days`` hold what arrived, ``snapshots`` merged day sums,
    and ``reports`` the payees of each batch that stand above the limit at the
    end of some day.
    """

    def __init__(self, out_dir: str, limit: float = PAYMENT_LIMIT, snapshot_batches: int = SNAPSHOT_BATCHES):
        self.limit, self.snapshot_batches = limit, snapshot_batches
        self.payments, self.days, self.snapshots, self.reports = (f"{out_dir.rstrip('/')}/{t}" for t in ("payments", "days", "snapshots", "reports"))

    def known_days(self, spark: SparkSession, before_batch: int) -> DataFrame:
        """Day sums of all batches before ``before_batch``: the last snapshot and the batches since."""
        since = max(before_batch - 1, 0) // self.snapshot_batches * self.snapshot_batches
        found = [committed_folder(spark, self.days, str(b)) for b in range(since, before_batch)]
        if since:
            found.append(committed_folder(spark, self.snapshots, str(since)))
        folders = [f for f in found if f]
        return spark.read.schema(DAY_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], DAY_SCHEMA)

    def __call__(self, raw_batch: DataFrame, batch_id: int) -> None:
        spark, batch = raw_batch.sparkSession, str(batch_id)
        if committed_folder(spark, self.reports, batch):
            return
        if batch_id and batch_id % self.snapshot_batches == 0:
            merged = _add_up(self.known_days(spark, batch_id))
            commit_batch(spark, self.snapshots, batch, lambda folder: merged.write.parquet(folder))
        commit_batch(spark, self.payments, batch, lambda folder: limited_payments(spread_scan(raw_batch, "source_row")).write.parquet(folder))
        arrived = spark.read.schema(PAYMENT_SCHEMA).parquet(committed_folder(spark, self.payments, batch))
        received = F.greatest("amount", F.lit(0).cast(MONEY))
        sums = arrived.groupBy(*DAY).agg(F.sum("amount").cast(MONEY).alias("total"), F.sum(received).cast(MONEY).alias("received"), F.count("*").alias("n"))
        commit_batch(spark, self.days, batch, lambda folder: sums.write.parquet(folder))
        new = spark.read.schema(DAY_SCHEMA).parquet(committed_folder(spark, self.days, batch))
        touched = self.known_days(spark, batch_id).join(new.select(*PAYEE).distinct(), PAYEE, "left_semi").unionByName(new)
        report = standings(touched, self.limit).where("payment_date = sure_day").select(
            F.lit(batch_id).cast("long").alias("batch_id"), *PAYEE, F.col("sure_day").alias("above_since"), F.col("all_total").alias("total_amount"))
        commit_batch(spark, self.reports, batch, lambda folder: report.write.parquet(folder))


def watch_limits(raw_stream: DataFrame, out_dir: str, limit: float = PAYMENT_LIMIT, available_now: bool = True) -> StreamingQuery:
    """Start the stream over raw payment rows. Starting again with the same ``out_dir`` goes on after the last batch."""
    writer = raw_stream.writeStream.foreachBatch(LimitWatcher(out_dir, limit)).option("checkpointLocation", f"{out_dir.rstrip('/')}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_crossings(spark: SparkSession, out_dir: str, limit: float = PAYMENT_LIMIT) -> DataFrame:
    """One row per payee and program year whose running total was ever above ``limit``, as of the batches so far.

    It depends neither on the order of arrival nor on how rows were batched.
    """
    payments, days = (
        table if (table := read_committed(spark, f"{out_dir.rstrip('/')}/{name}")) is not None else spark.createDataFrame([], schema)
        for name, schema in (("payments", PAYMENT_SCHEMA), ("days", DAY_SCHEMA))
    )
    return crossings(payments, days, limit)


def read_reports(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """What was reported while the stream ran, by ``batch_id``; None before the first batch."""
    return read_committed(spark, f"{out_dir.rstrip('/')}/reports")

"""Continuous ingestion of delivered sales files, with daily revenue kept up to date.

The input is a streaming DataFrame of raw delivered lines (``file_name, line_no,
line, received_at``) in arrival order, all lines of a delivery arriving together.
Each micro-batch is handled in ``foreachBatch``:

1. keep the earliest delivery of each file name in the batch, and drop file
   names accepted by an earlier batch (a re-sent file adds nothing);
2. parse the accepted lines into typed bronze sales rows;
3. sum up the batch's lines per day, or per order for buying sessions.

Every write of batch ``n`` goes to folders named ``batch_id=n`` in overwrite
mode. When a restarted query replays a batch, Spark hands it the same input
under the same id, so the replay replaces its own earlier output: nothing is
lost or counted twice. Progress itself lives in the query's checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators.joins import broadcast_if_small
from strata.plans import silver
from strata.plans.schemas import LANDING_LAYOUTS
from strata.sources.landing import parse_lines

_PREFIX, _SCHEMA = LANDING_LAYOUTS["crm_sales_details"]
BRONZE_COLUMNS = ["file_name", "line_no", "received_at", *_SCHEMA.fieldNames()]


class SalesLandingStream:
    """Bronze sales rows and daily revenue maintained from a stream of delivered lines."""

    # What revenue and lines are summed up by, and the silver columns behind it.
    summary_keys = {"order_date": "sls_order_dt"}

    def __init__(self, spark: SparkSession, root: str, at: _dt.datetime | None = None, compact_every: int = 50):
        self.spark = spark
        self.root = root.rstrip("/")
        self.at = at or _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
        self.compact_every = compact_every

    @property
    def bronze_path(self) -> str:
        return f"{self.root}/bronze_sales"

    @property
    def files_path(self) -> str:
        return f"{self.root}/accepted_files"

    @property
    def daily_path(self) -> str:
        return f"{self.root}/daily_revenue_parts"

    @property
    def snapshot_path(self) -> str:
        return f"{self.root}/daily_revenue_snapshots"

    @property
    def files_snapshot_path(self) -> str:
        return f"{self.root}/accepted_files_snapshots"

    def _accepted_before(self, batch_id: int) -> DataFrame:
        """Names accepted by earlier batches: the last snapshot before and the batches after it."""
        done = (batch_id - 1) // self.compact_every * self.compact_every if self.compact_every and batch_id else 0
        folders = [f"{self.files_snapshot_path}/upto={done}"] if done else []
        folders += [f"{self.files_path}/batch_id={i}" for i in range(done + 1 if done else 0, batch_id)]
        if not folders:
            return self.spark.createDataFrame([], "file_name string")
        return self.spark.read.schema("file_name string, received_at timestamp").parquet(*folders).select("file_name")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Accept, parse and aggregate one micro-batch; safe to replay with the same id."""
        lines = batch.filter(F.col("file_name").startswith(_PREFIX))
        # From the lines as delivered: a file with a header alone is accepted too.
        files = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at")).where("received_at IS NOT NULL")
        files = files.join(self._accepted_before(batch_id), on="file_name", how="left_anti").persist()
        try:
            # Lines are read again rather than kept: one small row per file says which to take.
            taken = broadcast_if_small(files.select(F.col("file_name").alias("__file"), F.col("received_at").alias("__first")))
            accepted = lines.join(taken, (F.col("file_name") == F.col("__file")) & (F.col("received_at") == F.col("__first")), "left_semi")
            rows = parse_lines(accepted, _PREFIX, _SCHEMA).select(*BRONZE_COLUMNS)
            bronze = f"{self.bronze_path}/batch_id={batch_id}"
            rows.write.mode("overwrite").parquet(bronze)
            cleansed = silver.sales(self.spark.read.schema(rows.schema).parquet(bronze), self.at)
            sums = self._summed(cleansed.select(*[F.col(c).alias(k) for k, c in self.summary_keys.items()], F.col("sls_sales").alias("revenue"), F.lit(1).alias("lines")))
            sums.write.mode("overwrite").parquet(f"{self.daily_path}/batch_id={batch_id}")
            files.coalesce(1).write.mode("overwrite").parquet(f"{self.files_path}/batch_id={batch_id}")
            if self.compact_every and batch_id and batch_id % self.compact_every == 0:
                seen = self._accepted_before(batch_id).union(files.select("file_name"))
                seen.coalesce(1).write.mode("overwrite").parquet(f"{self.files_snapshot_path}/upto={batch_id}")
        finally:
            files.unpersist()
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch_id)

    def _latest_snapshot(self) -> tuple[int, DataFrame | None]:
        try:
            snapshots = self.spark.read.parquet(self.snapshot_path)
        except AnalysisException:
            return -1, None
        upto = snapshots.agg(F.max("upto")).first()[0]
        if upto is None:
            return -1, None
        return int(upto), snapshots.filter(F.col("upto") == upto).drop("upto")

    def compact(self, upto_batch: int) -> None:
        """Fold the daily partials of batches up to ``upto_batch`` into one snapshot.

        Reads then need only the latest snapshot and the partials after it. The
        snapshot folder is named by ``upto_batch`` and written in overwrite mode, so
        a replayed batch rewrites the same snapshot; old partials are kept.
        """
        done, base = self._latest_snapshot()
        if done >= upto_batch:
            return
        parts = self.spark.read.parquet(self.daily_path)
        parts = parts.filter((F.col("batch_id") > done) & (F.col("batch_id") <= upto_batch)).drop("batch_id")
        combined = parts if base is None else base.unionByName(parts)
        self._summed(combined).write.mode("overwrite").parquet(f"{self.snapshot_path}/upto={upto_batch}")

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = False, interval: str | None = None) -> StreamingQuery:
        """Start the ingestion query over ``stream`` with its progress in ``checkpoint``."""
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif interval:
            writer = writer.trigger(processingTime=interval)
        return writer.start()

    def bronze(self) -> DataFrame:
        """Every accepted sales line, with its file name, line number and arrival time."""
        return self.spark.read.parquet(self.bronze_path).select(*BRONZE_COLUMNS)

    def _summed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.summary_keys).agg(F.sum("revenue").alias("revenue"), F.sum("lines").cast("bigint").alias("lines"))

    def sums(self) -> DataFrame:
        """Revenue and lines per summary key over everything ingested so far: the latest snapshot and the parts after it."""
        done, base = self._latest_snapshot()
        parts = self.spark.read.parquet(self.daily_path).filter(F.col("batch_id") > done).drop("batch_id")
        return self._summed(parts if base is None else base.unionByName(parts))

    def daily_revenue(self) -> DataFrame:
        """Revenue and line count per order date over everything ingested so far.

        NULL dates form one group, and revenue is NULL when every amount of the day is NULL.
        """
        return self.sums()


class BuyingSessionStream(SalesLandingStream):
    """Each customer's orders that follow one another closely, kept right as files land.

    The stream keeps one row per customer, day and order. Sessions are cut from the days, of
    which a customer has few however much they buy, so a late line of any age can extend a session
    or join two.
    """

    summary_keys = {"sls_cust_id": "sls_cust_id", "order_date": "sls_order_dt", "order_number": "sls_ord_num"}

    def sessions(self, gap_days: int = 30) -> DataFrame:
        """One row per session: a longest run of order dates, each at most ``gap_days`` after the one before.

        ``orders`` are distinct order numbers, ``lines`` all rows. Lines without a customer or a
        valid date are left out; ``revenue`` is NULL when every amount is.
        """
        orders = self.sums().where("sls_cust_id IS NOT NULL AND order_date IS NOT NULL")
        own = Window.partitionBy("sls_cust_id").orderBy("order_date")
        days = orders.select("sls_cust_id", "order_date").distinct()
        fresh = F.coalesce(F.datediff("order_date", F.lag("order_date").over(own)) > gap_days, F.lit(True))
        starts = days.withColumn("start", F.when(fresh, F.col("order_date")))
        starts = starts.select(F.col("sls_cust_id").alias("__customer"), F.col("order_date").alias("__day"), F.max("start").over(own).alias("first_date"))
        cut = orders.join(starts, (F.col("sls_cust_id") == F.col("__customer")) & (F.col("order_date") == F.col("__day")))
        by_order = cut.groupBy("sls_cust_id", "first_date", "order_number").agg(
            F.max("order_date").alias("last_date"), F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")
        )
        return by_order.groupBy("sls_cust_id", "first_date").agg(
            F.max("last_date").alias("last_date"), F.count("*").alias("orders"), F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")
        )

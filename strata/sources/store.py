"""Layered Parquet tables, published atomically and recorded in a ledger.

Every write goes to a folder of its own, ``<root>/<layer>/<table>/<run>-<attempt>``,
and becomes visible only when a ledger row naming that folder is appended after
the write job has committed. A job that dies half-way therefore leaves a folder
no reader ever sees, and a restarted run can ask the ledger which of its tables
are already complete. A ledger row may also name a part: its folder then adds that
part to the table, or replaces the part's former folder. Old folders are never deleted
by this module.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("appended", T.BooleanType()),
        T.StructField("part", T.StringType()),
    ]
)
# Tables are written once and kept, so they take the codec that packs them best.
CODEC = "zstd"
NOTHING = ""  # the path of a table or part without rows


@dataclass(frozen=True)
class Version:
    """What a stored table consists of: its folders, their rows, when the last was recorded, and the folders of its named parts."""

    paths: tuple[str, ...]
    row_count: int
    committed_at: _dt.datetime
    parts: dict[str, str] = field(default_factory=dict)


def run_key(*parts) -> str:
    """A short stable id for a run with these parameters."""
    text = "|".join("" if p is None else (p.isoformat() if hasattr(p, "isoformat") else str(p)) for p in parts)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def scratch_root(spark: SparkSession, name: str = "strata") -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory) from the
    session; the caller must have one configured.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return f"{base.rstrip('/')}/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to a fresh scratch folder and read back from there.

    Like a checkpoint, but in compressed columns: wide rows take a fraction of the space.
    """
    path = scratch_root(df.sparkSession, "stored")
    df.write.parquet(path, compression=CODEC)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*[F.col(f"`{c}`") for c in df.columns])


class LayerStore:
    """Bronze, silver, gold and report tables stored as Parquet under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/_ledger"

    def write(
        self, df: DataFrame, layer: str, table: str, run_id: str, partition_by: list[str] | None = None
    ) -> tuple[DataFrame, int, str]:
        """Write ``df`` as a new, not yet visible version of ``layer.table``.

        ``partition_by`` writes one folder per value of those columns, so readers
        filtering on them (a date range of the fact, say) skip the other folders.
        Returns the table read back, its row count and its folder; ``record``
        makes it visible.
        """
        attempt = uuid.uuid4().hex[:12]
        path = f"{self.root}/{layer}/{table}/{run_id}-{attempt}"
        # The row count is observed while the write runs, not by a second scan.
        observed = Observation(f"rows_{attempt}")
        writer = df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path, compression=CODEC)
        rows = int(observed.get["rows"])
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns), rows, path

    def record(self, entries: list[tuple], parts: list[tuple] = ()) -> None:
        """Make written folders visible, all at once, by one ledger append.

        Those of ``entries``, ``(run_id, layer, table, path, rows)``, replace the table. Those of
        ``parts`` have a part's name at the end; they add that part or replace it. A path may be
        ``NOTHING``. Each ledger append goes to a folder of its own, so concurrent ones never
        share an output folder.
        """
        if not entries and not parts:
            return
        now = _dt.datetime.now(_dt.timezone.utc)
        rows = [(*e, now, False, None) for e in entries] + [(*e[:5], now, True, e[5]) for e in parts]
        folder = f"{self.ledger_path}/{uuid.uuid4().hex[:12]}"
        self.spark.createDataFrame(rows, LEDGER_SCHEMA).coalesce(1).write.parquet(folder)

    def publish(
        self, df: DataFrame, layer: str, table: str, run_id: str, partition_by: list[str] | None = None
    ) -> tuple[DataFrame, int, str]:
        """Write ``df`` as a new version of ``layer.table`` and record it (see ``write``)."""
        written, rows, path = self.write(df, layer, table, run_id, partition_by)
        self.record([(run_id, layer, table, path, rows)])
        return written, rows, path

    def _ledger(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).option("recursiveFileLookup", "true").parquet(self.ledger_path)
        except AnalysisException:
            return None

    def committed(self, run_id: str | None = None, until: _dt.datetime | None = None) -> dict[tuple[str, str], Version]:
        """The current version of each ``(layer, table)``, as recorded by one run or any, or as it was ``until`` a time."""
        ledger = self._ledger()
        if ledger is None:
            return {}
        if run_id is not None:
            ledger = ledger.filter(F.col("run_id") == run_id)
        if until is not None:
            ledger = ledger.filter(F.col("committed_at") <= until)
        # At equal times, what replaces a table comes before the parts that fill it anew.
        order = F.struct("committed_at", F.coalesce("appended", F.lit(False)).alias("adds"), "path")
        replaced = F.max(F.when(~order["adds"], order)).over(Window.partitionBy("layer", "table_name"))
        newest = F.col("part").isNull() | (order == F.max(order).over(Window.partitionBy("layer", "table_name", "part")))
        current = ledger.withColumns({"replaced": replaced, "newest": newest}).where(F.col("newest") & (F.col("replaced").isNull() | (order >= F.col("replaced"))))
        latest = current.groupBy("layer", "table_name").agg(
            F.sort_array(F.collect_list(F.struct("committed_at", "path", "part"))).alias("folders"), F.sum("row_count").alias("row_count")
        )
        return {
            (r["layer"], r["table_name"]): Version(
                tuple(f["path"] for f in r["folders"] if f["path"] != NOTHING), int(r["row_count"]), r["folders"][-1]["committed_at"],
                {f["part"]: f["path"] for f in r["folders"] if f["part"] is not None},
            )
            for r in latest.collect()
        }

    def read(self, version: Version) -> DataFrame:
        return self.spark.read.parquet(*version.paths)

    def table(self, layer: str, table: str, run_id: str | None = None) -> DataFrame:
        """The latest committed version of ``layer.table``."""
        found = self.committed(run_id).get((layer, table))
        if found is None:
            raise KeyError(f"no committed table {layer}.{table}")
        return self.read(found)


def register_views(store: LayerStore, run_id: str | None = None) -> list[str]:
    """Temporary views ``<layer>_<table>`` over the latest committed tables, for ``spark.sql``.

    Returns the view names, for example ``gold_fact_sales`` or ``silver_crm_cust_info``.
    """
    names = []
    for (layer, table), version in sorted(store.committed(run_id).items()):
        if not version.paths:
            continue
        name = f"{layer}_{table}"
        store.read(version).createOrReplaceTempView(name)
        names.append(name)
    return names

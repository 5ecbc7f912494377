"""The bronze, silver and gold warehouse, composed from the layer builders.

``derive_silver`` and ``derive_gold`` compose the layers lazily, so Catalyst sees
one plan from source scan to report and prunes what a report does not need.
``Warehouse`` runs the same builders as a refresh: each table is published
through a ``LayerStore`` and the next layer reads the stored tables.
"""

from __future__ import annotations

import datetime as _dt
import threading
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from strata.operators.ranges import DEFAULT_ROWS_PER_RANGE
from strata.plans import gold, reports, silver
from strata.plans.changes import CHANGES_LAYER, changed_keys, lines_with, row_changes
from strata.plans.schemas import SOURCES
from strata.sources.files import add_lineage, read_source
from strata.sources.store import NOTHING, LayerStore, Version, run_key, stored as store_once

GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")
FILES_LAYER = "loaded_files"


@dataclass
class RunSettings:
    """Parameters fixed for one run: load time, run date, source labels and tuning."""

    at: _dt.datetime
    as_of: _dt.date
    labels: dict[str, str] = field(default_factory=dict)
    fmt: str = "parquet"
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE
    broadcast_bytes: int | None = None
    on_failure: str = "continue"
    # Columns to partition the stored fact by, for example ["order_date"] at large scale.
    fact_partition_by: list[str] | None = None

    @staticmethod
    def now(**kw) -> "RunSettings":
        at = _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)
        return RunSettings(at=kw.pop("at", None) or at, as_of=kw.pop("as_of", None) or at.date(), **kw)


def forgotten_files(store: LayerStore, run_id: str, tables) -> list[tuple]:
    """Ledger entries that empty the lists of files loaded into ``tables``.

    Silver built from the extracts alone holds no deliveries, so they must count as not loaded.
    """
    lists = store.committed()
    return [(run_id, FILES_LAYER, t, NOTHING, 0) for t in tables if (FILES_LAYER, t) in lists]


def source_path(source_dir: str, table: str, fmt: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.{fmt}"


class LazyTables(Mapping):
    """Tables by name, each built on first use and then kept.

    A job that needs one silver table does not pay for planning (and the sizing
    passes) of the other five.
    """

    def __init__(self, builders: dict):
        self._builders = builders
        self._built: dict[str, DataFrame] = {}
        # Re-entrant: building one table may look up another of the same mapping.
        self._lock = threading.RLock()

    def __getitem__(self, name: str) -> DataFrame:
        with self._lock:
            if name not in self._built:
                self._built[name] = self._builders[name]()
            return self._built[name]

    def __iter__(self):
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def read_sources(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> LazyTables:
    """The six extracts of ``source_dir``, each typed with its declared schema."""
    return LazyTables(
        {t: (lambda t=t, s=s: read_source(spark, source_path(source_dir, t, fmt), s, fmt)) for t, s in SOURCES.items()}
    )


def derive_bronze(sources, settings: RunSettings, source_dir: str = "") -> LazyTables:
    """Each extract with its lineage columns, built on first use."""
    return LazyTables(
        {
            t: (lambda t=t: add_lineage(sources[t], settings.at, settings.labels.get(t) or source_path(source_dir, t, settings.fmt)))
            for t in sources
        }
    )


def derive_silver(tables, settings: RunSettings) -> LazyTables:
    """The six silver tables from bronze or raw tables of the same names, built on first use."""
    at = settings.at
    return LazyTables(
        {
            "crm_cust_info": lambda: silver.customers(tables["crm_cust_info"], at),
            "crm_prd_info": lambda: silver.products(tables["crm_prd_info"], at, settings.rows_per_range),
            "crm_sales_details": lambda: silver.sales(tables["crm_sales_details"], at),
            "erp_cust_az12": lambda: silver.demographics(tables["erp_cust_az12"], at, settings.as_of),
            "erp_loc_a101": lambda: silver.locations(tables["erp_loc_a101"], at),
            "erp_px_cat_g1v2": lambda: silver.categories(tables["erp_px_cat_g1v2"], at),
        }
    )


def derive_gold(s, settings: RunSettings, materialize=None) -> LazyTables:
    """Dimensions and fact from silver tables, built on first use.

    ``materialize`` (for example ``checkpointed``) is applied to each dimension
    before anything reads it, so the fact is keyed to exactly the rows stored and
    the numbering runs once.
    """
    keep = materialize or (lambda df: df)
    tables: LazyTables

    def customers():
        return keep(
            gold.dim_customers(
                s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"], settings.rows_per_range, settings.broadcast_bytes
            )
        )

    def products():
        return keep(
            gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"], settings.rows_per_range, settings.broadcast_bytes)
        )

    def fact():
        return gold.fact_sales(
            s["crm_sales_details"], tables["dim_products"], tables["dim_customers"], settings.broadcast_bytes
        )

    tables = LazyTables({"dim_customers": customers, "dim_products": products, "fact_sales": fact})
    return tables


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the session's reliable checkpoint directory, lineage cut."""
    return df.checkpoint(eager=True)


class Warehouse:
    """A full or resumed refresh of every layer from one source folder into a store."""

    def __init__(self, spark: SparkSession, source_dir: str, store: LayerStore, settings: RunSettings):
        self.spark = spark
        self.source_dir = source_dir
        self.store = store
        self.settings = settings
        labels = [settings.labels.get(t) or source_path(source_dir, t, settings.fmt) for t in SOURCES]
        self.run_id = run_key(settings.at, settings.as_of, *labels)
        self._done: dict[tuple[str, str], Version] = {}
        self._lock = threading.Lock()

    # -- one table at a time -------------------------------------------------
    def _publish(self, layer: str, table: str, build, partition_by: list[str] | None = None) -> DataFrame:
        found = self._done.get((layer, table))
        if found is not None:
            return self.store.read(found)
        written, rows, path = self.store.publish(build(), layer, table, self.run_id, partition_by)
        with self._lock:
            self._done[(layer, table)] = Version((path,), rows, _dt.datetime.now())
        return written

    def _publish_many(self, layer: str, builds: dict) -> dict[str, DataFrame]:
        """Write independent tables of one layer as concurrent Spark jobs, then record them together.

        The tables do not read each other, so their jobs share the cluster instead
        of leaving it idle while a small table's job finishes. One ledger append
        makes the whole layer visible; tables written before a crash but not yet
        recorded are simply written again by a resumed run.
        """
        todo = {t: b for t, b in builds.items() if (layer, t) not in self._done}
        with ThreadPoolExecutor(max_workers=max(1, len(todo))) as pool:
            futures = {t: pool.submit(lambda b=b, t=t: self.store.write(b(), layer, t, self.run_id)) for t, b in todo.items()}
            written = {t: f.result() for t, f in futures.items()}
        entries = [(self.run_id, layer, t, path, rows) for t, (_, rows, path) in written.items()]
        if layer == "silver":
            entries += forgotten_files(self.store, self.run_id, written)
        self.store.record(entries)
        with self._lock:
            for t, (_, rows, path) in written.items():
                self._done[(layer, t)] = Version((path,), rows, _dt.datetime.now())
        return {t: written[t][0] if t in written else self.store.read(self._done[(layer, t)]) for t in builds}

    def _stored(self, layer: str) -> dict[str, DataFrame]:
        names = GOLD_TABLES if layer == "gold" else tuple(SOURCES)
        return {t: self.store.read(self._done[(layer, t)]) for t in names}

    # -- layers --------------------------------------------------------------
    def load_bronze(self) -> dict[str, DataFrame]:
        """Land the six extracts with lineage, replacing old content."""
        bronze = derive_bronze(read_sources(self.spark, self.source_dir, self.settings.fmt), self.settings, self.source_dir)
        return self._publish_many("bronze", {t: (lambda t=t: bronze[t]) for t in bronze})

    def transform_silver(self, from_sources: bool = False) -> dict[str, DataFrame]:
        """Cleanse the stored bronze tables (or the extracts themselves) into silver."""
        if from_sources:
            inputs = read_sources(self.spark, self.source_dir, self.settings.fmt)
        else:
            inputs = self._stored("bronze")
        silver_frames = derive_silver(inputs, self.settings)
        return self._publish_many("silver", {t: (lambda t=t: silver_frames[t]) for t in silver_frames})

    def check_silver(self) -> DataFrame:
        """The silver quality report, stored with its sample violations."""
        s = self._stored("silver")
        return self._report(
            "quality_silver",
            lambda: reports.silver_checks(
                s["crm_cust_info"], s["crm_prd_info"], s["crm_sales_details"], s["erp_cust_az12"],
                s["erp_px_cat_g1v2"], self.settings.as_of,
            ),
        )

    def _report(self, name: str, checks) -> DataFrame:
        """Store a report and its samples together; only then may a failed check stop the run."""
        if ("reports", name) in self._done:
            report = self.store.read(self._done[("reports", name)])
        else:
            found, samples = reports.run_checks(self.spark, checks())
            report = self._publish_many("reports", {name: lambda: found, f"{name}_samples": lambda: samples})[name]
        if self.settings.on_failure == "raise":
            reports.raise_if_failed(report)
        return report

    def build_gold(self, silver_tables: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
        """Store both dimensions, then the fact keyed to the stored dimensions.

        Reads the stored silver tables unless ``silver_tables`` are given.
        """
        s = silver_tables if silver_tables is not None else self._stored("silver")
        settings = self.settings
        dims = self._publish_many(
            "gold",
            {
                "dim_customers": lambda: gold.dim_customers(
                    s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"],
                    settings.rows_per_range, settings.broadcast_bytes,
                ),
                "dim_products": lambda: gold.dim_products(
                    s["crm_prd_info"], s["erp_px_cat_g1v2"], settings.rows_per_range, settings.broadcast_bytes
                ),
            },
        )
        dc, dp = dims["dim_customers"], dims["dim_products"]
        fact = self._publish(
            "gold",
            "fact_sales",
            lambda: gold.fact_sales(s["crm_sales_details"], dp, dc, settings.broadcast_bytes),
            settings.fact_partition_by,
        )
        return {"dim_customers": dc, "dim_products": dp, "fact_sales": fact}

    def check_gold(self) -> DataFrame:
        """The gold quality report, stored with its sample violations."""
        g = self._stored("gold")
        return self._report("quality_gold", lambda: reports.gold_checks(g["dim_customers"], g["dim_products"], g["fact_sales"]))

    # -- whole runs ----------------------------------------------------------
    def refresh(self, resume: bool = False) -> DataFrame:
        """Bronze, silver, silver report, gold, gold report; returns each data table's row count.

        With ``resume`` the tables this run already committed are kept and only the
        missing ones are built, each from the stored tables of the layer before.
        """
        self._done = dict(self.store.committed(self.run_id)) if resume else {}
        self.load_bronze()
        self.transform_silver()
        self.check_silver()
        self.build_gold()
        self.check_gold()
        return self.counts(["bronze", "silver", "gold"])

    def follow_silver(self) -> tuple[DataFrame, DataFrame]:
        """Bring gold and both reports up to the stored silver tables; returns the fact and what has changed in it.

        The dimensions are built anew. Fact rows are added for new sales lines, and the fact is
        written anew only if lines have gone or if keys of earlier lines have changed. The
        three tables and their changes become visible together, so a run that stopped on the way is
        finished with the same changes. Nothing is rebuilt if silver hasn't changed since.
        """
        found = self.store.committed()
        changed = max(v.committed_at for (layer, _), v in found.items() if layer == "silver")
        self._done = {k: v for k, v in found.items() if k[0] in ("bronze", "silver") or v.committed_at > changed}
        self.check_silver()
        if all(("gold", t) in self._done for t in GOLD_TABLES):
            self.check_gold()
            fact = self.store.read(found["gold", "fact_sales"])
            return fact, row_changes(fact.limit(0), fact.limit(0))
        changes = self._update_gold(found)
        found = self.store.committed()
        self._done |= {k: v for k, v in found.items() if k[0] == "gold"}
        self.check_gold()
        return self.store.read(found["gold", "fact_sales"]), changes

    def _update_gold(self, found: dict[tuple[str, str], Version]) -> DataFrame:
        s, settings, table = self._stored("silver"), self.settings, "crm_sales_details"
        old = {t: self.store.read(found["gold", t]) for t in GOLD_TABLES}
        builds = {
            "dim_customers": lambda: gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"], settings.rows_per_range, settings.broadcast_bytes),
            "dim_products": lambda: gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"], settings.rows_per_range, settings.broadcast_bytes),
        }
        with ThreadPoolExecutor(max_workers=2) as pool:
            futures = {t: pool.submit(lambda t=t, b=b: self.store.write(b(), "gold", t, self.run_id)) for t, b in builds.items()}
            dims = {t: f.result() for t, f in futures.items()}
        new = {t: d[0] for t, d in dims.items()}
        entries = [(self.run_id, "gold", t, path, rows) for t, (_, rows, path) in dims.items()]

        # The folders of silver sales that the stored fact was built from, and those of now.
        before = self.store.committed(until=found["gold", "fact_sales"].committed_at)["silver", table].paths
        now = found["silver", table].paths
        empty = s[table].limit(0)
        lines = lambda paths: self.store.spark.read.schema(s[table].schema).parquet(*paths) if paths else empty
        came, went, stayed = (lines([p for p in a if (p in b) == same]) for a, b, same in ((now, before, False), (before, now, False), (now, before, True)))
        products = changed_keys(old["dim_products"], new["dim_products"], "product_number", "product_key").checkpoint()
        customers = changed_keys(old["dim_customers"], new["dim_customers"], "customer_id", "customer_key").checkpoint()
        moved = store_once(lines_with(stayed, products, customers))

        def keyed(sales: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
            return gold.fact_sales(sales, dimensions["dim_products"], dimensions["dim_customers"], settings.broadcast_bytes)

        parts = []
        if moved.isEmpty() and set(before) <= set(now) and not settings.fact_partition_by:
            _, rows, path = self.store.write(keyed(came, new), "gold", "fact_sales", self.run_id)
            parts.append((self.run_id, "gold", "fact_sales", path, rows, path))
        else:
            _, rows, path = self.store.write(keyed(s[table], new), "gold", "fact_sales", self.run_id, settings.fact_partition_by)
            entries.append((self.run_id, "gold", "fact_sales", path, rows))
        changes = {t: row_changes(old[t], new[t]) for t in builds} | {"fact_sales": row_changes(keyed(went.unionByName(moved), old), keyed(came.unionByName(moved), new))}
        stored = {t: self.store.write(c, CHANGES_LAYER, t, self.run_id) for t, c in changes.items()}
        self.store.record([*entries, *[(self.run_id, CHANGES_LAYER, t, path, rows) for t, (_, rows, path) in stored.items()]], parts)
        return stored["fact_sales"][0]

    def counts(self, layers) -> DataFrame:
        rows = []
        for layer in layers:
            names = GOLD_TABLES if layer == "gold" else tuple(SOURCES)
            for t in names:
                if (layer, t) in self._done:
                    rows.append((layer, t, self._done[(layer, t)].row_count))
        return self.spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")

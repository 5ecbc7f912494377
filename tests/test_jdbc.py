"""What the JDBC functions hand to Spark; no database takes part."""

from strata.sources.jdbc import partition_bounds, read_jdbc, write_jdbc

URL = "jdbc:postgresql://db.invalid/warehouse"


class Recorder:
    """Stands in for a session, a reader, a DataFrame or a writer, and notes every call."""

    def __init__(self, first=None):
        self.calls, self.first_row = [], first

    @property
    def read(self):
        return self

    write = read

    def first(self):
        return self.first_row

    def __getattr__(self, name):
        return lambda *args: self.calls.append((name, *args)) or self

    def options(self):
        return {c[1]: c[2] for c in self.calls if c[0] == "option"}


def test_a_plain_scan():
    spark = Recorder()
    read_jdbc(spark, URL, "gold.fact_sales", {"user": "reader"})
    assert spark.calls[0] == ("format", "jdbc") and spark.calls[-1] == ("load",)
    assert {k: str(v) for k, v in spark.options().items()} == {"url": URL, "dbtable": "gold.fact_sales", "fetchsize": "10000", "user": "reader"}


def test_a_scan_in_strides():
    spark = Recorder()
    read_jdbc(spark, URL, "t", partition_column="id", lower_bound=0, upper_bound=900, num_partitions=9, fetch_size=5)
    options = spark.options()
    assert (options["partitionColumn"], options["lowerBound"], options["upperBound"], options["numPartitions"], options["fetchsize"]) == ("id", 0, 900, 9, 5)


def test_bounds_are_one_aggregate_query():
    spark = Recorder({"lo": 3, "hi": None})
    assert partition_bounds(spark, URL, "t", "id") == (3, 0)
    assert spark.options()["dbtable"] == "(SELECT MIN(id) AS lo, MAX(id) AS hi FROM t) bounds"


def test_a_table_is_replaced():
    df = Recorder()
    write_jdbc(df, URL, "gold.fact_sales", {"user": "writer"}, batch_size=7, num_partitions=4, truncate=True)
    assert ("coalesce", 4) in df.calls and ("mode", "overwrite") in df.calls and df.calls[-1] == ("save",)
    assert df.options() == {"url": URL, "dbtable": "gold.fact_sales", "batchsize": 7, "truncate": "true", "user": "writer"}

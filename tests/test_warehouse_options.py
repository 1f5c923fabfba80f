"""Warehouse target options (no database is contacted)."""

from sessionflow.sources.warehouse import CatalogTarget, JdbcTarget


def test_jdbc_password_comes_from_the_environment(monkeypatch):
    # Made-up connection details and secret for the test.
    monkeypatch.setenv("TEST_WAREHOUSE_SECRET", "not-a-real-secret")
    t = JdbcTarget(url="jdbc:postgresql://db.example/analytics", user="loader", password_env="TEST_WAREHOUSE_SECRET")
    opts = t.options()
    assert opts == {"url": "jdbc:postgresql://db.example/analytics", "user": "loader", "password": "not-a-real-secret"}
    assert "password" not in JdbcTarget(url="jdbc:x").options()


def test_catalog_names():
    assert CatalogTarget().name("fact_sessions") == "fact_sessions"
    assert CatalogTarget(database="gold").name("fact_daily_metrics") == "gold.fact_daily_metrics"


class _Reader:
    """Stands in for a JDBC reader: keeps its options and refuses what Spark refuses."""

    def __init__(self, reads):
        self.seen, self.reads = {}, reads

    def format(self, _):
        return self

    def options(self, **options):
        self.seen |= options
        return self

    def option(self, name, value):
        return self.options(**{name: value})

    def load(self):
        assert not {"query", "dbtable"} <= set(self.seen)
        self.reads.append(self.seen)
        return self

    def first(self):
        return {"lo": 1, "hi": 9}


def test_split_read_takes_bounds_from_the_table_first():
    from sessionflow.sources.warehouse import read_table

    reads = []

    class Session:
        read = property(lambda self: _Reader(reads))

    read_table(Session(), JdbcTarget(url="jdbc:x"), "t", split_column="n", num_partitions=3)
    assert "MIN(n)" in reads[0]["query"]
    assert (reads[1]["dbtable"], reads[1]["lowerBound"], reads[1]["upperBound"], reads[1]["numPartitions"]) == ("t", "1", "9", 3)

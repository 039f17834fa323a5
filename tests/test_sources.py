"""The JDBC loader's read calls, checked with a stand-in reader (no database)."""

from datetime import date

from innsight.sources.tables import Tables, month_predicates


class _Reader:
    def __init__(self, spark):
        self.calls = []
        self.spark = spark

    def jdbc(self, url, table, **kw):
        self.calls.append((url, table, kw))
        return self.spark.createDataFrame([(1, "A")], "id bigint, name string")


class _Session:
    def __init__(self, spark):
        self.read = _Reader(spark)


def test_month_predicates_cover_every_row_once():
    preds = month_predicates(date(2024, 11, 15), date(2025, 2, 1))
    assert preds[:3] == ["date >= '2024-11-01' AND date < '2024-12-01'",
                         "date >= '2024-12-01' AND date < '2025-01-01'",
                         "date >= '2025-01-01' AND date < '2025-02-01'"]
    assert preds[-1] == "date < '2024-11-01' OR date >= '2025-02-01' OR date IS NULL"


def test_jdbc_reads_by_range_or_predicates(spark):
    fake = _Session(spark)
    props = {"user": "reader"}  # made-up credentials for the test
    tables = Tables.jdbc(fake, "jdbc:example://db", props, schema="public",
                         partitioning={"hotel": ("id", 1, 1000, 4),
                                       "channel_type": ["id < 10", "id >= 10"]})
    tables["channel_type"]
    tables["media_channel"]
    calls = {c[1]: c[2] for c in fake.read.calls}
    assert calls["public.channel_type"]["predicates"] == ["id < 10", "id >= 10"]
    assert "predicates" not in calls["public.media_channel"]
    assert calls["public.media_channel"]["properties"] == props


def test_jdbc_range_partitioning(spark):
    fake = _Session(spark)
    frames = Tables.jdbc(fake, "jdbc:example://db", {}, partitioning={"channel_type": ("id", 1, 9, 3)})
    frames["channel_type"]
    (_, table, kw), = fake.read.calls
    assert table == "channel_type"
    assert (kw["column"], kw["lowerBound"], kw["upperBound"], kw["numPartitions"]) == ("id", 1, 9, 3)


def test_jdbc_tables_can_have_other_names(spark):
    fake = _Session(spark)
    tables = Tables.jdbc(fake, "jdbc:example://db", {}, schema="public", names={"traffic_source": "source"})
    tables["traffic_source"]
    tables["channel_type"]
    assert [c[1] for c in fake.read.calls] == ["public.source", "public.channel_type"]

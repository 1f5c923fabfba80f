"""Tables that are written twice are derived once."""

import pytest

from sessionflow import schemas
from sessionflow.plans import reports
from sessionflow.sources import zones


@pytest.mark.parametrize(
    ("report", "writer", "repeated"),
    [("scan_parquet_partitioned", "write_partitioned", 2), ("overwrite_partitions", "write_partitioned", 2), ("sink_parquet_snapshot", "write_snapshot", 2)],
)
def test_repeated_writes_read_the_stored_result(spark, tmp_path, monkeypatch, report, writer, repeated):
    # Made-up clicks.
    raw = [(f"e{i}", "u", None, "click", "/p", f"2025-03-2{i}T09:00:00Z", "r", "00", "f") for i in range(4, 7)]
    spark.createDataFrame(raw, schemas.RAW_EVENT_LANDED).write.parquet(str(tmp_path / "raw_events.parquet"))
    spark.createDataFrame([], schemas.SESSION).write.parquet(str(tmp_path / "wh_sessions.parquet"))
    read, write = [], getattr(zones, writer)

    def recorded(df, *args, **options):
        read.append(df.inputFiles())
        write(df, *args, **options)

    monkeypatch.setattr(zones, writer, recorded)
    assert getattr(reports, report)(spark, str(tmp_path)).count() == 3
    assert not [f for files in read[-repeated:] for f in files if "raw_events.parquet" in f]

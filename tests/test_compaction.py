"""Merging small files keeps every row, and ingestion goes on as before."""

import uuid

import pytest
from pyspark.sql import functions as F

from storepulse.operators import messages as M
from storepulse.plans import compaction as C
from storepulse.sources import versions
from storepulse.sources.tables import read_parquet_table
from storepulse.streaming import ingestion as I
from tests.oracle import spark_rows

TABLES = ("products", "orders", "subscriptions", "unrouted_events")


@pytest.fixture
def batches(spark, sf0001):
    parsed = M.parse_messages(read_parquet_table(spark, sf0001, "shop_messages").distinct())
    part = F.pmod(F.xxhash64("payload_digest"), F.lit(4))
    return [parsed.where(part == n) for n in range(4)]


@pytest.fixture
def database(spark):
    name = f"compact_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def _content(spark, database, *without):
    return {t: spark_rows(spark.table(f"{database}.{t}").drop("stream_id", "batch_id", *without)) for t in TABLES}


def _files(spark, database):
    return {t: {r["file_path"]: (r["month"], r["file_size"]) for r in C._files(spark, f"{database}.{t}").collect()} for t in TABLES}


def test_one_small_file_a_month_stays_and_nothing_else_changes(spark, batches, database):
    for n, batch in enumerate(batches[:3]):
        I.write_routed_batch(batch, n, database, stream_id="b" if n == 2 else "a")
    before = _content(spark, database)
    counts = {r["table_name"]: r for r in C.compact_ingested_tables(spark, database).collect()}
    files = _files(spark, database)
    assert _content(spark, database) == before
    for t in TABLES:
        assert counts[t]["row_count"] == before[t].total() and counts[t]["file_count"] == len(files[t])
        assert len({month for month, _ in files[t].values()}) == len(files[t])
    C.compact_ingested_tables(spark, database)
    assert _files(spark, database) == files


def test_a_batch_writes_one_file_a_month_however_many_tasks_hold_its_rows(spark, batches, database):
    I.write_routed_batch(batches[0].repartition(6), 0, database, stream_id="a")
    for files in _files(spark, database).values():
        assert files and len(files) == len({month for month, _ in files.values()})


def test_a_repeated_batch_adds_nothing_and_a_new_one_all_its_rows(spark, batches, database):
    for n in (0, 1):
        I.write_routed_batch(batches[n], n, database, stream_id="a")
    C.compact_ingested_tables(spark, database)
    before = _content(spark, database, "ingested_at")
    I.write_routed_batch(batches[1], 1, database, stream_id="a")
    assert _content(spark, database, "ingested_at") == before
    added = I.write_routed_batch(batches[2], 2, database, stream_id="a", repeated=False)
    assert {t: rows.total() for t, rows in _content(spark, database).items()} == {t: before[t].total() + added[t] for t in TABLES}
    C.compact_ingested_tables(spark, database)
    assert {t: len(f) for t, f in _files(spark, database).items()} == {t: len({m for m, _ in f.values()}) for t, f in _files(spark, database).items()}


def test_files_of_the_least_size_stay_apart(spark, batches, database):
    for n, batch in enumerate(batches):
        I.write_routed_batch(batch, n, database, stream_id="a")
    C.compact_ingested_tables(spark, database, min_size=9000)
    for files in _files(spark, database).values():
        small = [month for month, size in files.values() if size < 9000]
        assert len(small) == len(set(small))


def test_a_stop_before_the_switch_changes_nothing(spark, batches, database, monkeypatch):
    for n in (0, 1):
        I.write_routed_batch(batches[n], n, database, stream_id="a")
    before, files = _content(spark, database), _files(spark, database)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(versions, "_switch", stop)
        C.compact_ingested_tables(spark, database)
    assert _content(spark, database) == before and _files(spark, database) == files

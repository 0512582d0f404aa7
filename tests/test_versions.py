"""Tables whose partitions are replaced all at once."""

import uuid

import pytest

from storepulse.sources import versions as V


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture
def table(spark):
    db = f"v_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db}")
    V.create_versioned_table(spark, f"{db}.t", "n int, who string, month int", ["who", "month"])
    spark.createDataFrame([(1, "a b", 1), (2, "a b", 2), (3, "it's", 1)], "n int, who string, month int").write.insertInto(V.current_table(spark, f"{db}.t"))
    return f"{db}.t"


def test_replaced_partitions_change_and_the_others_stay_where_they_are(spark, table):
    files = {r[0] for r in spark.table(table).where("who = \"it's\"").selectExpr("input_file_name()").collect()}
    new = spark.createDataFrame([(9, "a b", 1)], "n int, who string, month int")
    V.replace_partitions(new, table, [{"who": "a b", "month": 1}, {"who": "a b", "month": 2}])
    assert _rows(spark.table(table)) == [(3, "it's", 1), (9, "a b", 1)]
    assert {r[0] for r in spark.table(table).where("who = \"it's\"").selectExpr("input_file_name()").collect()} == files
    new.write.insertInto(V.current_table(spark, table))
    assert spark.table(table).count() == 3


@pytest.mark.parametrize("step", ["current_table", "sql_text", "_switch"])
def test_a_stop_at_any_step_leaves_the_old_version_whole(spark, table, monkeypatch, step):
    before = _rows(spark.table(table))

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(V, step, stop)
        V.replace_partitions(spark.createDataFrame([(9, "a b", 1)], "n int, who string, month int"), table, [{"who": "a b", "month": 1}])
    assert _rows(spark.table(table)) == before
    V.replace_partitions(spark.createDataFrame([], "n int, who string, month int"), table, [{"who": "a b", "month": 1}])
    assert _rows(spark.table(table)) == before[1:]

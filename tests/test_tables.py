"""Keyed loads and upserts on hand-built tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsledger.operators import tables

SCHEMA = "k long, v string, seq int"


def test_insert_update_and_upsert_rules(spark, scratch):
    target = spark.createDataFrame([(1, "a", 0)], SCHEMA)
    batch = spark.createDataFrame([(1, None, 1), (2, "b", 2), (2, "c", 3)], SCHEMA)
    tagged = tables.reject_duplicate_keys(batch, target, ["k"], ["seq"])
    accepted = {(r.k, r.v) for r in tagged.filter("outcome = 'accepted'").collect()}
    assert accepted == {(2, "b")}
    assert tagged.count() == batch.count()

    stamped = target.withColumn("at", F.lit(dt.datetime(2024, 1, 1)))
    updated = tables.update_by_key(stamped, batch.drop("seq").withColumn("seq", F.col("k")), ["k"], ["seq"],
                                   F.lit(dt.datetime(2024, 3, 1)), "at").collect()
    assert [(r.k, r.v, r.at) for r in updated] == [(1, None, dt.datetime(2024, 3, 1))]

    table = tables.UpsertTable(spark, f"{scratch}/t", keys=["k"])
    table.upsert(target)
    table.upsert(batch.filter("seq < 3"))
    table.upsert(batch.filter("seq = 3"))
    assert sorted((r.k, r.v) for r in table.read().collect()) == [(1, None), (2, "c")]


def test_upsert_is_idempotent_and_newer_wins(spark, scratch):
    table = tables.UpsertTable(spark, f"{scratch}/t", keys=["k"], order=["seq"])
    first = spark.createDataFrame([(1, "new", 5), (2, "x", 1)], SCHEMA)
    table.upsert(first)
    table.upsert(first)
    table.upsert(spark.createDataFrame([(1, "late", 3), (2, "y", 1), (3, "z", 0)], SCHEMA))
    once = sorted(tuple(r) for r in table.read().collect())
    table.upsert(spark.createDataFrame([(1, "late", 3), (2, "y", 1), (3, "z", 0)], SCHEMA))
    assert sorted(tuple(r) for r in table.read().collect()) == once == [(1, "new", 5), (2, "x", 1), (3, "z", 0)]


@pytest.mark.parametrize("part", [None, "part"])
def test_upsert_rewrites_only_touched_partitions(spark, scratch, part):
    table = tables.UpsertTable(spark, f"{scratch}/p", keys=["k"], order=["seq"], partition_by=part, buckets=50)
    schema = "k long, v string, seq int, part string"
    files = lambda: {r.k: r.file for r in spark.read.parquet(f"{scratch}/p").select("k", F.input_file_name().alias("file")).collect()}
    table.upsert(spark.createDataFrame([(1, "a", 1, "x"), (2, "b", 1, "y")], schema))
    before = files()
    table.upsert(spark.createDataFrame([(1, "a2", 2, "x")], schema))
    assert sorted((r.k, r.v) for r in table.read().collect()) == [(1, "a2"), (2, "b")]
    assert files()[2] == before[2] and files()[1] != before[1]


def test_key_and_indexed_columns_have_bloom_filters(spark, scratch):
    """Read back from the footers of the written files."""
    rows = spark.createDataFrame([(str(i), f"n{i}", "x") for i in range(50)], "id string, name string, note string")
    table = tables.UpsertTable(spark, f"{scratch}/b", keys=["id"], buckets=2)
    table.upsert(rows, tables.role_schema(rows.schema, keys=["id"], indexed=["name"]))
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for file in {r[0] for r in spark.read.parquet(f"{scratch}/b").select(F.input_file_name()).distinct().collect()}:
        source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(file), conf)
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
        columns = reader.getFooter().getBlocks().get(0).getColumns()
        filtered = {c.getPath().toDotString() for c in columns if c.getBloomFilterOffset() >= 0}
        reader.close()
        assert filtered == {"id", "name"}
    found = table.read()
    assert found.count() == 50 and found.schema["name"].metadata["max_length"] == 190


def test_reject_invalid_rows_by_stored_limits(spark):
    data = T.StructType([T.StructField("key", T.StringType()), T.StructField("idx", T.StringType()),
                         T.StructField("note", T.StringType())])
    layout = tables.role_schema(data, keys=["key"], indexed=["idx"])
    df = spark.createDataFrame([("1", "a" * 190, "x" * 5000), ("2", "a" * 191, None), (None, "a", None)], data)
    valid, rejected = tables.reject_invalid_rows(df, layout)
    assert [r.key for r in valid.collect()] == ["1"]
    assert {(r.key, r.reason) for r in rejected.collect()} == {("2", "too_long"), (None, "null_key")}
    assert valid.count() + rejected.count() == df.count()


def test_layout_round_trips_through_parquet(spark, scratch):
    data = T.StructType([T.StructField("sys_id", T.StringType()), T.StructField("a_value", T.StringType())])
    layout = tables.with_load_column(tables.role_schema(data, keys=["sys_id"], indexed=["a_value"]))
    tables.create_table(spark, layout, f"{scratch}/x")
    stored = tables.describe_layout(spark.read.parquet(f"{scratch}/x").schema)
    assert [(n, t, m, r) for n, t, m, r, _ in stored] == [
        ("sys_id", "STRING", 190, "key"), ("a_value", "STRING", 190, "indexed"),
        ("DataTimeStamp", "TIMESTAMP_NTZ", None, "plain")]


def test_append_rows_blanks_to_null_and_one_load_time(spark, scratch):
    df = spark.createDataFrame([("", "  "), ("a", None)], "x string, y string")
    tables.append_rows(df, f"{scratch}/a", tables.fixed_time(dt.datetime(2024, 3, 1)))
    rows = spark.read.parquet(f"{scratch}/a").collect()
    assert sorted((r.x or "", r.y or "") for r in rows) == [("", "  "), ("a", "")]
    assert len({r.DataTimeStamp for r in rows}) == 1
    assert any(r.x is None for r in rows)


def test_load_error_summary(spark):
    outcomes = spark.createDataFrame([("b", "duplicate_key"), ("a", "duplicate_key"), ("", "null_key"),
                                      ("c", "accepted")], "sys_id string, outcome string")
    got = {r.reason: (r.rejected, r.first_key) for r in tables.load_error_summary(outcomes, "task", "sys_id").collect()}
    assert got == {"duplicate_key": (2, "a"), "null_key": (1, "")}


def test_incremental_sync_of_overlapping_change_batches(spark, scratch):
    from opsledger.streaming import sync
    landing = f"{scratch}/changes"
    batches = [[(1, "a", 1), (2, "b", 1)], [(1, "a2", 2), (2, "b", 1)], [(1, "late", 0), (3, "c", 5)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{landing}/b{i}")
    table = tables.UpsertTable(spark, f"{scratch}/t", keys=["k"], order=["seq"])
    stream = sync.file_stream(spark, f"{landing}/*", spark.createDataFrame([], SCHEMA).schema, 1)
    got = sync.incremental_sync(stream, table, f"{scratch}/ck")
    assert sorted(tuple(r) for r in got.collect()) == [(1, "a2", 2), (2, "b", 1), (3, "c", 5)]


def test_create_keyed_table_layout(spark, scratch):
    df = spark.createDataFrame([("k", "2024-01-01")], "id string, day string")
    layout = tables.create_keyed_table(spark, df, f"{scratch}/k", keys=["id"], date_keys=["day"])
    assert [f.dataType.simpleString() for f in layout.fields] == ["string", "date", "timestamp_ntz"]
    assert not layout["id"].nullable


PARTED = "k int, v string, seq int, part string"


def test_a_key_stays_one_row_whatever_else_changes(spark, scratch):
    table = tables.UpsertTable(spark, f"{scratch}/t", keys=["k"], order=["seq"])
    table.upsert(spark.createDataFrame([(1, "a", 1, "unknown"), (2, "b", 1, "x")], PARTED))
    table.upsert(spark.createDataFrame([(1, "a2", 2, "y")], PARTED))
    table.upsert(spark.createDataFrame([(2, "late", 0, "y")], PARTED))
    assert sorted(map(tuple, table.read().collect())) == [(1, "a2", 2, "y"), (2, "b", 1, "x")]


@pytest.mark.parametrize("part", [None, "part"])
def test_an_empty_first_batch_creates_the_table(spark, scratch, part):
    table = tables.UpsertTable(spark, f"{scratch}/t", keys=["k"], order=["seq"], partition_by=part)
    table.upsert(spark.createDataFrame([], PARTED))
    assert tables.UpsertTable(spark, f"{scratch}/t", keys=["k"], partition_by=part).read().columns == ["k", "v", "seq", "part"]
    table.upsert(spark.createDataFrame([(1, "a", 1, "x")], PARTED))
    assert table.read().count() == 1


def test_new_columns_are_kept_and_missing_ones_are_null(spark, scratch):
    table = tables.UpsertTable(spark, f"{scratch}/t", keys=["k"], order=["seq"], partition_by="part")
    table.upsert(spark.createDataFrame([(1, "a", 1, "x"), (2, "b", 1, "y")], PARTED))
    table.upsert(spark.createDataFrame([(3, 1, "x", "new")], "k int, seq int, part string, more string"))
    assert sorted(map(tuple, table.read().collect())) == [(1, "a", 1, "x", None), (2, "b", 1, "y", None), (3, None, 1, "x", "new")]


def test_overwrite_leaves_nothing_of_the_old_rows(spark, scratch):
    table = tables.UpsertTable(spark, f"{scratch}/t", keys=["k"], order=["seq"], partition_by="part")
    table.upsert(spark.createDataFrame([(1, "a", 1, "x"), (2, "b", 1, "y")], PARTED))
    table.overwrite(spark.createDataFrame([(3, "c", 1, "z")], PARTED))
    assert [tuple(r) for r in table.read().collect()] == [(3, "c", 1, "z")]


def test_ranged_table_equals_an_unranged_one_with_one_shuffle(spark, scratch):
    batches = [spark.createDataFrame([(k % 7, k % 3, seq, f"{k}") for k in ks], "k int, part int, seq int, v string").withColumn("part", F.col("k") % 2)
               for ks, seq in ((range(20), 2), (range(5, 30), 1), (range(3), 3))]
    found = []
    for ranged in (False, True):
        table = tables.UpsertTable(spark, f"{scratch}/{ranged}", keys=["k"], order=["seq"], partition_by="part", ranged=ranged)
        for batch in batches:
            table.upsert(batch)
        found.append(sorted(map(tuple, table.read().collect())))
    assert found[0] == found[1] and len(found[0]) == 7
    merged = tables.merge_by_key(batches[0], batches[1], ["part", "k"], ["seq"], ranged=True).sortWithinPartitions("part", "k")
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1

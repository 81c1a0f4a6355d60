"""Paged and staged sources with file-backed fetch functions (the records are made up for the tests)."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import types as T

from opsledger.jobs.monitoring import land_series_month
from opsledger.operators import monitoring as mon
from opsledger.operators import records as rec_ops
from opsledger.session import shared_dir
from opsledger.sources.paged import read_paged, read_series_pages
from opsledger.sources.records import unwrap_records
from opsledger.sources.tables import SERIES_PAGES_SCHEMA
from opsledger.sources.staged import read_staged_batches, write_staged_batches

RECORDS = [(i, f"name-{i}") for i in range(47)]
SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])


@pytest.mark.parametrize("page_size,partitions", [(5, 3), (10, 8), (100, 2)])
def test_paged_read_does_not_depend_on_page_size(spark, page_size, partitions):
    df = read_paged(spark, lambda offset, limit: RECORDS[offset:offset + limit], SCHEMA, page_size,
                    partitions=partitions, name=f"paged_{page_size}")
    assert sorted(tuple(r) for r in df.collect()) == RECORDS


def test_a_failed_page_fails_the_read(spark):
    def fetch(offset, limit):
        if offset == 10:
            raise OSError("page 2 failed")
        return RECORDS[offset:offset + limit]
    with pytest.raises(Exception):
        read_paged(spark, fetch, SCHEMA, 5, partitions=2, name="paged_failing").collect()


def test_series_pages_follow_next_params(spark):
    def fetch(instance, start, end, params):
        page = int(params or 0)
        times = [start * 1000 + (page * 2 + i) * 60000 for i in range(2)]
        return {"data": {"datapoints": ["idleInterval"], "time": times, "values": [["5"], ["500"]]},
                "nextPageParams": str(page + 1) if page < 2 else None}
    instances = spark.createDataFrame([(1, 7, 11), (2, 7, 21)], "device_id long, datasource_id long, instance_id long")
    pages = read_series_pages(instances, fetch, 1704067200, 1706745600)
    assert pages.count() == 6
    assert sorted(r.page_no for r in pages.filter("instance_id = 11").collect()) == [0, 1, 2]
    assert pages.columns == SERIES_PAGES_SCHEMA.names
    mon.assert_no_gaps(pages)
    samples = mon.series_samples(pages)
    assert samples.count() == 12


def test_fetched_pages_are_kept_once_and_compressed(spark, scratch):
    def fetch(instance, start, end, params):
        first = int(params or 0)
        return {"data": {"datapoints": ["idleInterval"], "time": [(start + 60 * i) * 1000 for i in range(first, first + 1000)], "values": [[str(i * 7919 % 1009)] for i in range(first, first + 1000)]},
                "nextPageParams": str(first + 1000) if first < 19000 else None}

    def stored():
        return sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(shared_dir(spark).removeprefix("file:")) for f in files)
    instances = spark.createDataFrame([(1, 7, 11)], "device_id long, datasource_id long, instance_id long")
    before = stored()
    assert land_series_month(instances, fetch, dt.date(2024, 2, 1)).count() == 20
    assert 0 < stored() - before < 10 * 20000  # bytes a sample times samples
    for runs in (1, 2):
        assert land_series_month(instances, fetch, dt.date(2024, 2, 1), f"{scratch}/pages").count() == 20
        landed = spark.read.schema(SERIES_PAGES_SCHEMA).parquet(f"{scratch}/pages")
        assert landed.count() == 20 * runs and mon.series_samples(landed).count() == 20000


def test_a_series_page_that_cannot_be_fetched_fails_the_job(spark):
    def fetch(instance, start, end, params):
        if params:
            raise OSError("second page failed")
        return {"data": {}, "nextPageParams": "1"}
    instances = spark.createDataFrame([(1, 7, 11)], "device_id long, datasource_id long, instance_id long")
    with pytest.raises(Exception, match="second page failed"):
        read_series_pages(instances, fetch, 0, 1).collect()


def test_staged_batches_read_both_layouts_and_refuse_gaps(spark, scratch):
    folder = os.path.join(scratch, "staged")
    os.makedirs(folder)
    with open(os.path.join(folder, "tasks_0.json"), "w") as f:
        json.dump([{"id": 1, "name": "a"}, {"id": 2, "name": None}], f)
    with open(os.path.join(folder, "tasks_1.json"), "w") as f:
        f.write('{"id": 3, "name": "c"}\n{"id": 4, "name": "d"}\n')
    df = read_staged_batches(spark, folder, SCHEMA)
    assert sorted(tuple(r) for r in df.collect()) == [(1, "a"), (2, None), (3, "c"), (4, "d")]
    with open(os.path.join(folder, "tasks_3.json"), "w") as f:
        f.write('{"id": 5, "name": "e"}\n')
    with pytest.raises(ValueError):
        read_staged_batches(spark, folder, SCHEMA)


def test_staged_batch_writer_bounds_files(spark, scratch):
    df = spark.createDataFrame([(i, None if i % 2 else "x") for i in range(25)], "z long, a string")
    write_staged_batches(df, f"{scratch}/out", batch_rows=10)
    files = [f for f in os.listdir(f"{scratch}/out") if f.endswith(".json")]
    lines = [json.loads(line) for f in files for line in open(f"{scratch}/out/{f}")]
    assert len(lines) == 25 and all(list(d) == ["a", "z"] for d in lines)
    assert max(sum(1 for _ in open(f"{scratch}/out/{f}")) for f in files) <= 10


def test_display_value_flattening_and_load_columns(spark):
    df = spark.createDataFrame(
        [({"value": "k", "display_value": "K"}, {"value": "1", "display_value": "One"}, "x")],
        "sys_id struct<value: string, display_value: string>, "
        "state struct<value: string, display_value: string>, other string")
    flat = rec_ops.flatten_display_values(df)
    assert flat.columns == ["sys_id", "state.value", "state.display_value", "other"]
    assert rec_ops.select_load_columns(flat).columns == ["state.value", "state.display_value", "sys_id"]


def test_warehouse_query_raises_instead_of_returning_nothing(spark):
    from opsledger.sources.warehouse import read_query
    views = {"pages": spark.createDataFrame([(1, "task")], "page_id long, entity string")}
    assert read_query(spark, "SELECT entity, count(*) AS n FROM pages GROUP BY entity", views).collect()[0].n == 1
    with pytest.raises(Exception):
        read_query(spark, "SELECT missing_column FROM pages", views).collect()


def test_unreadable_pages_and_files_raise(spark, tmp_path):
    # Deliberately cut off, as a broken transfer would leave them.
    pages = spark.createDataFrame([(1, '{"result": [{"sys_id": {"value": "a"}}]}'), (2, '{"result": [{"sys_id": {"val')], "page_id int, body string")
    with pytest.raises(Exception, match="page without a readable result"):
        unwrap_records(pages, keep=("page_id",)).collect()
    for name, text in (("array", '[{"a": 1}, {"a":'), ("lines", '{"a": 1}\n{"a":')):
        (tmp_path / name).mkdir()
        (tmp_path / name / "b_0.json").write_text(text)
        with pytest.raises(Exception, match="FAILFAST|MALFORMED"):
            read_staged_batches(spark, str(tmp_path / name), T.StructType([T.StructField("a", T.IntegerType())])).collect()

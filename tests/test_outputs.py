"""Outputs of several jobs, visible together or not at all."""

import pytest
from pyspark.sql import functions as F

from eventlens.plans import outputs, pages
from eventlens.session import scratch_path
from eventlens.tablesets import TableSet
from tests.oracle import assert_same


def test_published_rows(spark, odd_dir):
    root = scratch_path(spark, "outputs")
    tables = outputs.publish_job_outputs_to(spark, odd_dir, root)
    for name, sql in outputs._JOBS_SQL.items():
        assert_same(tables.read(name), odd_dir, sql)
    assert assert_same(outputs.rows_by_day(tables), odd_dir, outputs.PUBLISHED_ROWS_SQL) > 10
    before = outputs.rows_by_day(tables).collect()
    outputs.publish_job_outputs_to(spark, odd_dir, root)
    assert sorted(outputs.rows_by_day(tables).collect()) == sorted(before)


def test_stopped_run_shows_the_last_finished_one(spark):
    tables = TableSet(spark, scratch_path(spark, "runs"))
    good = spark.range(3)
    stopped = good.select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    for name in ("results", "warnings"):
        with pytest.raises(LookupError):
            tables.read(name)
    with pytest.raises(Exception, match="stopped"):
        tables.replace({"results": good, "warnings": stopped})
    assert tables.read("results", "id long").count() == 0
    tables.replace({"results": good, "warnings": good.limit(0)})
    reader = tables.read("results")
    with pytest.raises(Exception, match="stopped"):
        tables.replace({"results": spark.range(9), "warnings": stopped})
    assert tables.read("results").count() == 3 and tables.read("warnings").count() == 0
    tables.replace({"results": spark.range(9), "warnings": good})
    assert (reader.count(), tables.read("results").count(), tables.read("warnings").count()) == (3, 9, 3)
    with pytest.raises(ValueError):
        tables.add("one", {"commits": good})


def test_log_lines_are_parsed_once(spark, odd_dir, capsys):
    for job in (pages.hot_pages, pages.late_page_hits):
        job(spark, odd_dir).explain()
        assert "access_log_lines" not in capsys.readouterr().out

"""Text files into typed tables and a quarantine."""

import os

import pytest
from pyspark.sql import functions as F

from eventlens.plans import ingest
from eventlens.plans.ingest import import_log_files, ingest_source
from eventlens.plans.pages import access_rows_of
from eventlens.sources.lines import read_numbered_lines
from eventlens.session import scratch_path
from eventlens.tablesets import TableSet

# Made-up lines, some deliberately malformed.
TEXTS = {
    "login": "1,10.0.0.1,fail,100\r\n\n2,10.0.0.1,fail,100\r\r\n3,,success,7\n4,x,fail,1.5\n",
    "order": "order_id,type,tx,time\n9,create,,5\n+9,pay,t,6\n 9,pay,t,6",
    "user_behavior": "1,2,3,pv,4\n1,2,99999999999,pv,4\n1,2,3,pv,4,5\n",
    "ad_click": "1,2,north,,4\n1,2,north\n",
    "access_log": "1.1.1.1 - - 02/06/2025:10:00:00 +0000 GET /a\r\n1.1.1.1 - - 02/Jun/2025:10:00:00 +0000 GET /a\n"
                  "1.1.1.1  - 02/06/2025:10:00:00 +0000 GET /a\n::1 - - 31/02/2025:10:00:00 +0000 GET /a\n",
}
MALFORMED = [("access_log", 2), ("access_log", 4), ("ad_click", 2), ("login", 2), ("login", 3), ("login", 5),
             ("order", 1), ("order", 4), ("user_behavior", 2), ("user_behavior", 3)]


@pytest.fixture
def files(tmp_path):
    for source, text in TEXTS.items():
        (tmp_path / source).write_bytes(text.encode())
    return {source: str(tmp_path / source) for source in TEXTS}


def test_import_splits_valid_and_malformed_lines(spark, files):
    folder = scratch_path(spark, "imported")
    bad = import_log_files(spark, files, folder).collect()
    assert sorted((r.source, r.line_no) for r in bad) == MALFORMED
    for r in bad:
        assert r.line == TEXTS[r.source].split("\n")[r.line_no - 1]
    for source, text in TEXTS.items():
        typed = {r.line_no for r in spark.read.parquet(os.path.join(folder, source)).collect()}
        lines = len(text.removesuffix("\n").split("\n"))
        assert typed == set(range(1, lines + 1)) - {n for s, n in MALFORMED if s == source}


def test_strict_mode_fails_on_a_malformed_line(spark, files):
    for source in TEXTS:
        with pytest.raises(Exception, match="malformed"):
            import_log_files(spark, {source: files[source]}, scratch_path(spark, "strict"), strict=True)


def test_each_load_counts_once(spark, monkeypatch):
    tables = TableSet(spark, scratch_path(spark, "loads"))

    def load(seq):
        lines = spark.createDataFrame([("login", seq, "1,a,fail,5"), ("login", seq, "1,a")],
                                      "source string, seq long, line string")
        return ingest_source(lines, "login", tables, f"day {seq}")

    def found():
        return [sorted((r.seq, r[-1] and r[2]) for r in tables.read(name, "seq long, line string, x int").collect())
                for name in ("login", "quarantine")]

    assert load(1) and not load(1)
    before = found()
    assert [len(rows) for rows in before] == [1, 1]
    # A load that stops between its two outputs shows neither; started again, it adds both once.
    with monkeypatch.context() as patched:
        patched.setattr(ingest, "quarantine_rows", lambda parsed: parsed.select(F.raise_error(F.lit("stopped"))))
        with pytest.raises(Exception, match="stopped"):
            load(2)
    assert found() == before
    assert load(2) and not load(2)
    assert [len(rows) for rows in found()] == [2, 2]


def test_import_goes_on_where_it_stopped(spark, files):
    folder = scratch_path(spark, "imported-twice")
    some = {source: files[source] for source in ("login", "order")}
    import_log_files(spark, some, folder)
    bad = import_log_files(spark, files, folder)
    assert sorted((r.source, r.line_no) for r in bad.collect()) == MALFORMED
    assert import_log_files(spark, files, folder).count() == len(MALFORMED)


def test_access_log_times_in_another_zone(spark):
    lines = spark.createDataFrame([(1, "a - - 30/03/2025:12:00:00 +0000 GET /"), (2, "a - - 29/03/2025:12:00:00 x GET /")],
                                  "seq long, line string")
    for zone, hours in (("UTC", (12, 12)), ("+08:00", (4, 4)), ("Europe/Berlin", (10, 11))):
        rows = access_rows_of(lines, zone=zone).select("seq", F.hour("ts").alias("h")).sort("seq").collect()
        assert tuple(r.h for r in rows) == hours


def test_lines_are_numbered_across_blocks_and_files(spark, tmp_path):
    (tmp_path / "part-0").write_text("".join(f"a{n}\n" for n in range(1, 5001)))
    (tmp_path / "part-1").write_text("".join(f"a{n}\n" for n in range(5001, 5010)))
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "3000")
    try:
        got = read_numbered_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set(size, before)
    assert len(got) == 5009 and all(r.line == f"a{r.line_no}" for r in got)


def test_lines_are_numbered_without_a_shuffle(spark, tmp_path):
    # Made-up lines, read in several blocks.
    texts = {f"part-{i}": [f"{i} {k} {k * 7919 % 10007}" for k in range(20_000)] for i in range(3)}
    for name, lines in texts.items():
        (tmp_path / name).write_text("\n".join(lines))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "20k", "spark.sql.files.maxPartitionBytes": "100k"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        numbered = read_numbered_lines(spark, str(tmp_path))
        assert "SortMergeJoin" not in numbered._jdf.queryExecution().executedPlan().toString()
        assert [r.line for r in numbered.sort("line_no").collect()] == sum(texts.values(), [])
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)

"""Log text files followed as they land. All lines are made up."""

import os

from pyspark.sql import functions as F

from eventlens.streaming import log_folder
from eventlens.streaming.log_folder import follow_log_folder
from eventlens.streaming.runner import new_run_dir
from eventlens.tablesets import TableSet

TEXTS = {
    ("login", 0): "1,10.0.0.1,fail,100\r\n\n2,10.0.0.1,fail,200\nbad\n",
    ("login", 1): "3,,success,50",
    ("order", 0): "order_id,type,tx,time\n",
    ("ad_click", 7): "1,2,north,,4\n",
    ("access_log", 2): "1.1.1.1 - - 02/06/2025:10:00:00 +0000 GET /a\n1.1.1.1 - -\n",
    ("weather", 0): "12 degrees\n",
}
FILES = {("login", 0): (4, 2, 2), ("login", 1): (1, 1, None), ("order", 0): (1, 0, 1), ("ad_click", 7): (1, 1, None),
         ("access_log", 2): (2, 1, 2), ("weather", 0): (1, 0, 1)}


def land(folder, *keys, name="part-0"):
    for source, number in keys:
        path = os.path.join(folder, f"source={source}", f"file_no={number}")
        os.makedirs(path, exist_ok=True)
        with open(os.path.join(path, name), "w", newline="") as file:
            file.write(TEXTS[source, number])


def contents(tables):
    return {name: sorted(map(str, tables.read(name).collect())) for name in ("login", "access_log", "quarantine", "files")}


def check(tables):
    files = tables.read("files").collect()
    assert {(r.source, r.file_no): (r.lines, r.valid, r.first_bad_line) for r in files} == FILES
    assert len(files) == len(FILES) and all(r.valid + r.malformed == r.lines for r in files)
    assert sorted((r.file_no, r.line_no, r.user_id) for r in tables.read("login").collect()) == [(0, 1, 1), (0, 3, 2), (1, 1, 3)]
    assert [r.h for r in tables.read("access_log").select(F.hour("ts").alias("h")).collect()] == [2]
    bad = {(r.source, r.file_no, r.line_no): r.line for r in tables.read("quarantine").collect()}
    assert len(bad) == 5 and bad["login", 0, 2] == "" and bad["weather", 0, 1] == "12 degrees"


def test_files_landing_in_any_order_load_once(spark, tmp_path):
    seen = []
    for turn, keys in enumerate(([*TEXTS], [*TEXTS][::-1])):
        folder, run = str(tmp_path / str(turn)), new_run_dir(spark, "folder")
        land(folder, *keys[:3])
        follow_log_folder(spark, folder, run, "+08:00")
        land(folder, *keys[2:])
        # Copies of a file that was loaded, and of one that is still to be.
        land(folder, keys[0], keys[-1], name="part-1")
        tables = follow_log_folder(spark, folder, run, "+08:00", files_per_trigger=2 if turn else None)
        check(tables)
        seen.append(contents(tables))
        follow_log_folder(spark, folder, run, "+08:00")
        assert contents(tables) == seen[-1]
    assert seen[0] == seen[1]


def test_stopped_loads_start_again(spark, tmp_path, monkeypatch):
    folder, run = str(tmp_path), new_run_dir(spark, "folder-stop")
    land(folder, *TEXTS)
    add = TableSet.add

    def stop_before(self, name, outputs):
        raise KeyError("stopped before the commit")

    def stop_after(self, name, outputs):
        add(self, name, outputs)
        raise KeyError("stopped after the commit")

    for stop in (stop_before, stop_after):
        with monkeypatch.context() as patched:
            patched.setattr(log_folder.TableSet, "add", stop)
            try:
                follow_log_folder(spark, folder, run, "+08:00")
                raise AssertionError("the run should have stopped")
            except Exception as error:
                assert "stopped" in str(error)
    check(follow_log_folder(spark, folder, run, "+08:00"))


def test_files_without_a_source_or_number_are_left_out(spark, tmp_path):
    folder, nothing = str(tmp_path), "__HIVE_DEFAULT_PARTITION__"
    land(folder, ("login", 0))
    for source, number in ((nothing, 0), ("login", nothing)):
        path = os.path.join(folder, f"source={source}", f"file_no={number}")
        os.makedirs(path)
        with open(os.path.join(path, "part-0"), "w") as file:
            file.write("5,10.0.0.1,fail,100\nbad\n")
    tables = follow_log_folder(spark, folder, new_run_dir(spark, "folder-nulls"))
    assert [(r.source, r.file_no, r.lines) for r in tables.read("files").collect()] == [("login", 0, 4)]
    assert tables.read("login").count() == 2 and tables.read("quarantine").count() == 2

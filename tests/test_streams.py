"""Streams give the same tables as their batch forms under chunking, repeats and restarts."""

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from fixtures import run_files, stdout_text
from simlake.io import stream_store
from simlake.streaming import live, runner
from simlake.streaming.versioned import run_bucket


def _chunks(data_dir, name, n, repeat_first=False):
    """Split a table into n files in arrival order; optionally deliver the first file twice."""
    t = pq.read_table(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
    d = tempfile.mkdtemp(prefix=f"stream-{name}-")
    step = (t.num_rows + n - 1) // n
    for k in range(n):
        pq.write_table(t.slice(k * step, step), os.path.join(d, f"part-{k:03d}.parquet"))
    if repeat_first:
        pq.write_table(t.slice(0, step), os.path.join(d, "part-999-again.parquet"))
    return d, t


def test_live_tables_equal_batch_after_chunks_repeats_and_restart(spark, data_dir):
    src, t = _chunks(data_dir, "log_lines", 4, repeat_first=True)
    last = sorted(os.listdir(src))[-2]
    held = os.path.join(tempfile.mkdtemp(), last)
    os.rename(os.path.join(src, last), held)
    store = tempfile.mkdtemp(prefix="live-store-")
    tables = ["sessions", "cycles", "steps", "latest"]
    runner.live_pipeline(spark, src, store, tables, max_files=1)
    os.rename(held, os.path.join(src, last))
    runner.live_pipeline(spark, src, store, tables, max_files=1)
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "log_lines.parquet"))
    lines = live.dedupe_lines(raw)
    stored = runner.stored_lines(spark, store)
    assert stored.count() == lines.count() == stored.select("run_id", "line_no").distinct().count()
    assert_same_rows(stored, lines.toPandas(), ["run_id", "line_no"])
    for name, key in [("sessions", ["run_id", "session"]), ("cycles", ["run_id", "cycle"]),
                      ("steps", ["run_id", "session", "step"]), ("latest", ["run_id"])]:
        assert_same_rows(runner.live_table(spark, store, name), runner.LIVE_TABLES[name](lines).toPandas(), key)


def test_status_stream_equals_batch_events(spark, data_dir):
    src, _ = _chunks(data_dir, "log_lines", 1)
    store = tempfile.mkdtemp(prefix="status-store-")
    got = runner.stream_run_status(spark, src, store, nsw=5, idle_timeout_s=600)
    lines = live.dedupe_lines(spark.read.parquet(os.path.join(data_dir, "sf0.001", "log_lines.parquet")))
    want = live.run_status_events(lines, nsw=5, idle_timeout_s=600)
    assert_same_rows(got, want.toPandas(), ["run_id", "line_no", "event"])
    assert got.filter(F.col("event") == "stalled").count() >= 1


@pytest.mark.parametrize("n_files", [2, 7])
def test_status_stream_takes_lines_in_any_order_and_resumes(spark, data_dir, n_files):
    t = pq.read_table(os.path.join(data_dir, "sf0.001", "log_lines.parquet"))
    shuffled = t.take(np.random.default_rng(n_files).permutation(t.num_rows))
    src, store = tempfile.mkdtemp(prefix="status-random-"), tempfile.mkdtemp(prefix="status-store-")
    step = (t.num_rows + n_files - 1) // n_files
    for k in range(n_files):
        pq.write_table(shuffled.slice(k * step, step), os.path.join(src, f"part-{k:03d}.parquet"))
        if k == n_files // 2:
            runner.stream_run_status(spark, src, store, nsw=5, idle_timeout_s=600, max_files=1)
    got = runner.stream_run_status(spark, src, store, nsw=5, idle_timeout_s=600, max_files=1)
    lines = live.dedupe_lines(spark.read.parquet(os.path.join(data_dir, "sf0.001", "log_lines.parquet")))
    assert_same_rows(got, live.run_status_events(lines, nsw=5, idle_timeout_s=600).toPandas(), ["run_id", "line_no", "event"])


def test_line_store_keeps_the_earliest_arrival_of_later_copies(spark):
    src, store = tempfile.mkdtemp(prefix="copies-"), tempfile.mkdtemp(prefix="copies-store-")
    for hour in (14, 13, 15):  # made-up log lines
        day = "TIMESTAMP'2026-01-05 {:02d}:00:00'"
        spark.sql(f"SELECT 'r1' run_id, 'h' host, 1L line_no, 'x' line, {day.format(12)} event_time, {day.format(hour)} arrived_at") \
            .coalesce(1).write.mode("append").parquet(src)
        runner.live_pipeline(spark, src, store, [], max_files=1)
    assert [(r.line_no, r.first_arrival.hour) for r in runner.stored_lines(spark, store).collect()] == [(1, 13)]


def test_a_replaced_file_or_another_setting_gets_its_own_store(spark, tmp_path):
    def store(*settings):
        return stream_store(spark, "job", str(tmp_path), "feed", *settings)

    (tmp_path / "feed.parquet").write_text("old")
    first = store(5)
    assert store(5) == first != store(6)
    (tmp_path / "feed.parquet").write_text("newer")
    assert store(5) != first
    (tmp_path / "landing.parquet").mkdir()
    before = stream_store(spark, "job", str(tmp_path), "landing")
    (tmp_path / "landing.parquet" / "part-0").write_text("x")
    assert stream_store(spark, "job", str(tmp_path), "landing") == before


def test_live_tables_equal_batch_when_lines_arrive_in_random_order(spark, data_dir):
    t = pq.read_table(os.path.join(data_dir, "sf0.001", "log_lines.parquet"))
    order = np.random.default_rng(11).permutation(t.num_rows)
    shuffled = t.take(order)
    src = tempfile.mkdtemp(prefix="stream-random-")
    step = (t.num_rows + 4) // 5
    for k in range(5):
        pq.write_table(shuffled.slice(k * step, step), os.path.join(src, f"part-{k:03d}.parquet"))
    store = tempfile.mkdtemp(prefix="live-random-")
    runner.live_pipeline(spark, src, store, ["sessions", "steps", "latest", "cycles"], max_files=1)
    lines = live.dedupe_lines(spark.read.parquet(os.path.join(data_dir, "sf0.001", "log_lines.parquet")))
    for name, key in [("sessions", ["run_id", "session"]), ("cycles", ["run_id", "cycle"]),
                      ("steps", ["run_id", "session", "step"]), ("latest", ["run_id"])]:
        assert_same_rows(runner.live_table(spark, store, name), runner.LIVE_TABLES[name](lines).toPandas(), key)


def test_status_stream_is_the_same_in_another_session_time_zone(spark, data_dir):
    src, _ = _chunks(data_dir, "log_lines", 1)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = runner.stream_run_status(spark, src, tempfile.mkdtemp(prefix="status-tz-"), nsw=5, idle_timeout_s=600)
        lines = live.dedupe_lines(spark.read.parquet(os.path.join(data_dir, "sf0.001", "log_lines.parquet")))
        want = live.run_status_events(lines, nsw=5, idle_timeout_s=600)
        assert sorted(got.collect()) == sorted(want.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def _make_unreadable(folder):
    """Spoil the stored Parquet files, so that whoever reads them fails."""
    files = [os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]
    assert files
    for f in files:
        with open(f, "wb") as out:
            out.write(b"spoilt for the test")


@pytest.mark.parametrize("table", ["sessions", "steps", "latest", "cycles"])
def test_a_batch_reads_no_lines_from_before_the_session_or_cycle_it_continues(spark, table):
    src, store = tempfile.mkdtemp(prefix="tail-"), tempfile.mkdtemp(prefix="tail-store-")
    # Made-up log lines of one run: two sessions, the second in two batches.
    energy = "   1 F= -.26E+02 E0= -.25E+02  d E =0"
    batches = [["vasp.6", "DAV:   1", "DAV:   2", energy, "POSITIONS: reading from stdin"],
               ["vasp.6", "DAV:   1", "DAV:   2"],
               ["DAV:   3", energy, "VASP exited with code 0"]]
    done = 0
    for k, lines in enumerate(batches):
        rows = [("r1", "h", done + i, line, done + i, 1000 + done + i) for i, line in enumerate(lines, 1)]
        (spark.createDataFrame(rows, "run_id string, host string, line_no bigint, line string, e bigint, a bigint")
         .select("run_id", "host", "line_no", "line", F.timestamp_seconds("e").alias("event_time"),
                 F.timestamp_seconds("a").alias("arrived_at")).coalesce(1).write.mode("append").parquet(src))
        done += len(lines)
        if k == 2:
            _make_unreadable(f"{store}/lines/batch_id=0")
        runner.live_pipeline(spark, src, store, [table], max_files=1)
    want = runner.LIVE_TABLES[table](live.dedupe_lines(spark.read.parquet(src)))
    assert sorted(runner.live_table(spark, store, table).collect()) == sorted(want.collect())


def test_latest_results_read_only_the_session_results_of_a_batch_s_runs(spark):
    src, store = tempfile.mkdtemp(prefix="latest-"), tempfile.mkdtemp(prefix="latest-store-")
    # Made-up log lines of two runs, each in its own batch.
    lines = ["vasp.6", "DAV:   1", "   1 F= -.26E+02 E0= -.25E+02  d E =0", "POSITIONS: reading from stdin"]
    for run in ("r1", "r2"):
        rows = [(run, "h", i, line) for i, line in enumerate(lines, 1)]
        (spark.createDataFrame(rows, "run_id string, host string, line_no bigint, line string")
         .select("*", F.timestamp_seconds("line_no").alias("event_time"), F.timestamp_seconds("line_no").alias("arrived_at"))
         .coalesce(1).write.mode("append").parquet(src))
        runner.live_pipeline(spark, src, store, ["latest"], max_files=1)
        if run == "r1":
            _make_unreadable(f"{store}/{runner.SESSION_RESULTS}/batch_id=0")
    got = runner.live_table(spark, store, "latest").collect()
    assert sorted((r.run_id, r.step, r.free_energy, r.n_steps) for r in got) == [("r1", 1, -26.0, 1), ("r2", 1, -26.0, 1)]


@pytest.mark.parametrize("table, scans", [(live.live_steps, 1), (live.live_scf_cycles, 2)])
def test_steps_and_cycles_do_not_read_their_lines_again_and_again(spark, capsys, table, scans):
    lines = spark.createDataFrame([("r1", 1, 1, "DAV:   1")], "run_id string, session int, line_no bigint, line string")
    table(lines.withColumn("event_time", F.timestamp_seconds("line_no"))).explain()
    assert capsys.readouterr().out.count("Scan ") == scans


def test_archive_batch_reads_only_the_stored_files_of_its_runs(spark):
    src, store = tempfile.mkdtemp(prefix="files-"), tempfile.mkdtemp(prefix="files-store-")
    ids = spark.range(1000).select(F.concat(F.lit("r"), "id").alias("run_id"))
    a, b = [r[0] for r in ids.filter(run_bucket() == 7).limit(2).collect()]
    text = stdout_text([([(0.1, 0.2, 0.3)], "-.26E+02", "-.25E+02", 2)], 1)
    for k, run in enumerate((a, b)):
        run_files(spark, [(run, "stdout", text, 0, k + 1)]).coalesce(1).write.mode("append").parquet(src)
        tables = runner.incremental_archive(spark, src, store, max_files=1)
        if k == 0:
            _make_unreadable(f"{store}/files/batch_id=0")
    assert sorted(r.run_id for r in tables["final"].collect()) == sorted([a, b])


def test_sessions_are_numbered_across_stretches_of_a_long_run(spark):
    starts = [5, 4095, 4096, 4097, 20000]
    rows = [("r1", n, "vasp.6" if n in starts else "x") for n in [1, 4000, 8192, 19999, 20001, *starts]]
    got = live.with_sessions(spark.createDataFrame(rows, "run_id string, line_no bigint, line string"))
    assert {r.line_no: r.session for r in got.collect()} == {
        n: max(1, sum(s <= n for s in starts)) for _, n, _ in rows}

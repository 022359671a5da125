"""Sweep jobs, resumable stores and incremental archive ingest."""

import itertools
import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import assert_same_rows
from simlake.operators import reconcile, sweeps
from simlake.plans.archive import Archive
from simlake.sinks import append_new
from simlake.streaming import runner
from simlake.plans import jobs

SWEEP_DDL = ("result_id bigint, system string, sample int, method string, run_id string, n_atoms int, "
             "energy double, n_steps int, n_scf int, wall_s double, error string, finished_at timestamp")


def sweep(spark):
    t = dt.datetime(2026, 1, 5)
    nan = float("nan")
    rows = [
        (1, "CH4-a", 0, "file+bfgs", "r1", 5, -24.0, 10, 100, 50.0, None, t),
        (2, "CH4-a", 0, "live+bfgs", "r2", 5, -24.1, 10, 40, 20.0, None, t),
        (3, "CH4-a", 0, "live+bfgs", "r3", 5, -24.2, 8, 30, 10.0, None, t + dt.timedelta(hours=1)),
        (4, "CH4-a", 0, "live+al", "r4", 5, nan, None, None, nan, None, t),
        (5, "CH4-a", 1, "live+bfgs", "r5", 5, -24.0, 9, 20, 5.0, None, t),
        (6, "CH4-a", 1, "file+bfgs", "r6", 5, None, None, None, None, "crashed", t),
        (7, "CH4-a", 0, "live+fire", "r7", 5, -24.0, 0, 0, 0.0, None, t),
    ]
    return spark.createDataFrame(rows, SWEEP_DDL)


def test_latest_and_baseline_ratios(spark):
    latest = sweeps.latest_sweep_results(sweep(spark))
    rows = {(r.sample, r.method): r for r in latest.collect()}
    assert rows[(0, "live+bfgs")].result_id == 3 and rows[(0, "live+bfgs")].n_reports == 2
    assert rows[(0, "live+al")].failed and rows[(0, "live+al")].energy is None
    cmp = {(r.sample, r.method): r for r in sweeps.compare_to_baseline(latest).collect()}
    assert cmp[(0, "live+bfgs")].time_ratio == 0.2 and cmp[(0, "live+bfgs")].scf_diff == -70
    assert cmp[(0, "live+al")].time_ratio is None and cmp[(1, "live+bfgs")].time_ratio is None
    assert cmp[(0, "file+bfgs")].scf_ratio == 1.0
    best = sweeps.best_method(latest, "n_scf").collect()
    assert [(r.method, r.total) for r in best] == [("live+fire", 0.0)]
    pend = {(r.sample, r.method): r.status for r in sweeps.pending_work(sweep(spark)).collect()}
    assert len(pend) == 8 and pend[(1, "file+bfgs")] == "todo" and pend[(0, "live+al")] == "todo"
    assert pend[(0, "live+bfgs")] == "cached"


def test_append_store_adds_only_new_keys(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="append-"), "results")
    latest = sweeps.latest_sweep_results(sweep(spark)).select(*sweeps.KEY, "result_id", "energy", "error")
    first = append_new(spark, latest.filter(F.col("sample") == 0), store, sweeps.KEY, "method")
    assert first.count() == 4
    second = append_new(spark, latest, store, sweeps.KEY, "method")
    assert second.count() == 6

    def rows_on_disk():
        return sum(pq.read_metadata(os.path.join(d, f)).num_rows
                   for d, _, fs in os.walk(store) for f in fs if f.endswith(".parquet"))

    before = rows_on_disk()
    again = append_new(spark, latest, store, sweeps.KEY, "method")
    assert sorted(again.collect()) == sorted(second.collect())
    assert rows_on_disk() == before == 6


def test_incremental_archive_equals_whole_archive(spark, data_dir):
    t = pq.read_table(os.path.join(data_dir, "sf0.001", "run_files.parquet"))
    src = tempfile.mkdtemp(prefix="runfiles-")
    step = (t.num_rows + 2) // 3
    for k in range(3):
        pq.write_table(t.slice(k * step, step), os.path.join(src, f"part-{k}.parquet"))
    store = tempfile.mkdtemp(prefix="incremental-")
    got = runner.incremental_archive(spark, src, store, max_files=1)
    whole = Archive(spark.read.parquet(os.path.join(data_dir, "sf0.001", "run_files.parquet")))
    assert_same_rows(got["final"], reconcile.final_results(whole.results).toPandas(), ["run_id"])
    assert_same_rows(got["results"], whole.results.toPandas(), ["run_id", "step"])
    again = runner.incremental_archive(spark, src, store, max_files=1)
    assert_same_rows(again["final"], reconcile.final_results(whole.results).toPandas(), ["run_id"])


def test_a_live_lock_of_another_writer_refuses_and_a_stale_one_does_not(spark):
    import time

    import pytest

    from simlake import sinks
    store = os.path.join(tempfile.mkdtemp(prefix="lock-"), "results")
    os.makedirs(store)
    # A lock file of a made-up other application.
    other = os.path.join(store, "_writer-app-other.lock")
    open(other, "w").close()
    df = sweeps.latest_sweep_results(sweep(spark)).select(*sweeps.KEY, "result_id")
    with pytest.raises(RuntimeError):
        append_new(spark, df, store, sweeps.KEY, "method")
    old = time.time() - sinks.LOCK_TTL_S - 60
    os.utime(other, (old, old))
    assert append_new(spark, df, store, sweeps.KEY, "method").count() == 6
    assert os.path.exists(other)


def test_a_slow_writer_keeps_its_lock(spark):
    import time

    from simlake import sinks
    store = tempfile.mkdtemp(prefix="lock-")
    with sinks.single_writer(spark, store, ttl_s=1):
        time.sleep(2.5)
        (lock,) = [os.path.join(store, f) for f in os.listdir(store) if f.startswith(sinks.LOCK_PREFIX)]
        assert time.time() - os.path.getmtime(lock) < 1
    assert not os.listdir(store) or all(not f.startswith(sinks.LOCK_PREFIX) for f in os.listdir(store))


def test_sweep_grid_has_every_combination_once_with_its_own_key(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    log = spark.read.parquet(os.path.join(folder, "sweep_results.parquet")).toPandas()
    names = ["system", "n_atoms", "sample", "method"]
    grid = jobs.sweep_grid(spark, folder).toPandas()
    want = set(itertools.product(*[log[n].unique().tolist() for n in names]))
    assert set(grid[names].itertuples(index=False, name=None)) == want
    assert len(grid) == len(want) == grid["task_key"].nunique()

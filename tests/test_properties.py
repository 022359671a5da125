"""Properties: a file cut at any byte never yields a wrong complete frame, and results
do not depend on how many partitions a shuffle uses."""

import os
import random

import pyarrow.parquet as pq

from fixtures import run_files
from simlake.operators import reconcile
from simlake.plans.archive import Archive


def _full_run(data_dir):
    t = pq.read_table(os.path.join(data_dir, "sf0.001", "run_files.parquet")).to_pandas()
    t = t.sort_values(["modified_at", "file_id"]).groupby(["run_id", "kind"]).tail(1)
    for run, g in t.groupby("run_id"):
        kinds = {r.kind: r.text for r in g.itertuples() if r.text}
        if {"stdout", "outcar", "vasprun"} <= set(kinds) and "incar" in kinds:
            return kinds
    raise AssertionError("no run with all three outputs")


def test_cut_files_never_give_a_wrong_complete_frame(spark, data_dir):
    kinds = _full_run(data_dir)
    rng = random.Random(7)
    rows = [("full", k, v) for k, v in kinds.items()]
    for c in range(24):
        for k, v in kinds.items():
            cut = v if k == "incar" else v[: rng.randrange(0, len(v) + 1)]
            rows.append((f"cut{c}", k, cut))
    res = {(r.run_id, r.step): r for r in Archive(run_files(spark, rows)).results.collect()}
    full = {step: r for (run, step), r in res.items() if run == "full"}
    assert full
    checked = 0
    for (run, step), r in res.items():
        if run == "full":
            continue
        f = full.get(step)
        assert f is not None, (run, step)
        assert abs(r.free_energy - f.free_energy) <= 1e-5 * max(1.0, abs(f.free_energy)), (run, step)
        assert len(r.forces) == len(f.forces), (run, step)
        for a, b in zip(r.forces, f.forces):
            assert all(abs(x - y) <= 1e-5 for x, y in zip(a, b)), (run, step)
        checked += 1
    assert checked > 0


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    rf = spark.read.parquet(os.path.join(data_dir, "sf0.01", "run_files.parquet"))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        out = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            final = reconcile.final_results(Archive(rf.repartition(int(n))).results)
            out.append(sorted(final.collect()))
        assert out[0] == out[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)

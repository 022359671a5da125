"""Core scaling, live throughput and path barriers against plain versions of their rules."""

import datetime as dt
import os
import re
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from simlake.functions import text as T
from simlake.operators import scoring
from simlake.plans import jobs
from simlake.plans.archive import Archive
from simlake.streaming import runner


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_core_scaling(spark, data_dir, sf):
    folder = os.path.join(data_dir, sf)
    a = Archive(spark.read.parquet(os.path.join(folder, "run_files.parquet")))
    properties = {r.run_id: (r.major, r.n_atoms) for r in a.properties.collect()}
    want = defaultdict(lambda: [0, 0, 0, 0.0])
    for f in a.files.where("kind = 'outcar' and text is not null").collect():
        n, loops, cores = 0, [], None
        for line in f.text.split("\n")[:-1]:
            n += bool(re.search(r"Iteration\s+\d+\s*\(\s*\d+\s*\)", line))
            cores = int(m[1]) if (m := re.search(r"running on\s+(\d+)\s+total cores", line)) else cores
            if "LOOP+:" in line:
                if n and (m := re.search(rf"real time\s*({T.NUM})", line)):
                    loops.append((n, float(m[1])))
                n = 0
        key = (*properties[f.run_id], cores)
        if loops and None not in key:
            for i, v in enumerate((1, len(loops), sum(n for n, _ in loops), sum(s for _, s in loops))):
                want[key][i] += v
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.core_scaling(spark, folder).collect()}
    assert got.keys() == want.keys() != set()
    for key, values in want.items():
        assert got[key] == pytest.approx((*values, values[3] / values[2]))


def test_throughput_is_the_same_in_any_chunks(spark, data_dir):
    table = pq.read_table(os.path.join(data_dir, "sf0.001", "log_lines.parquet"))
    source, store = tempfile.mkdtemp(prefix="throughput-"), tempfile.mkdtemp(prefix="throughput-store-")
    for k, start in enumerate(range(0, len(table), len(table) // 3 + 1)):  # the slices overlap
        pq.write_table(table.slice(max(0, start - 50), len(table) // 3 + 51), os.path.join(source, f"part-{k}.parquet"))
    runner.live_pipeline(spark, source, store, [runner.THROUGHPUT], max_files=1)
    lines = {(r["run_id"], r["line_no"]): r for r in table.to_pylist()}
    want = defaultdict(lambda: [set(), 0, 0])
    for r in lines.values():
        cell = want[r["host"], r["event_time"].replace(minute=0, second=0, microsecond=0, tzinfo=None)]
        cell[0].add(r["run_id"])
        cell[1] += r["line"].startswith("DAV:")
        cell[2] += bool(T.ENERGY_RE.match(r["line"].strip()))
    got = {(r.host, r.hour_start.astimezone(dt.UTC).replace(tzinfo=None)): tuple(r)[2:] for r in runner.live_throughput(spark, store).collect()}
    assert got == {k: (len(runs), scf, steps) for k, (runs, scf, steps) in want.items()}


def test_path_barriers(spark):
    energies = {0: [1.0, 3.0, 2.0], 1: [0.0, None, 1.0], 2: [5.0, 5.0]}
    rows = [(10 * p + i, p, i, e) for p, path in energies.items() for i, e in enumerate(path)]
    table = spark.createDataFrame(rows, "structure_id long, pair_id long, image int, energy double")
    got = {r.pair_id: tuple(r)[1:] for r in scoring.path_barriers(table.drop("energy"), table).collect()}
    assert got == {0: (3, 0, 1, 2.0, 1.0, 1.0), 1: (3, 1, None, None, None, None), 2: (2, 0, 0, 0.0, 0.0, 0.0)}


def test_path_barriers_of_all_pairs(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    paths = {r.pair_id for r in jobs.interpolate_images(spark, folder).select("pair_id").distinct().collect()}
    barriers = jobs.path_barriers(spark, folder).collect()
    assert {r.pair_id for r in barriers} == paths and any(r.barrier is not None for r in barriers)
    assert all(r.barrier >= 0 and r.reverse_barrier >= 0 for r in barriers if r.barrier is not None)

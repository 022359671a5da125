"""Trajectories, restart plans and the checks built on them."""

import math
import os
from collections import defaultdict

import pytest

import fixtures as fx
from simlake.operators import reconcile
from simlake.plans import jobs
from simlake.plans.archive import Archive


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_steps_carry_the_chosen_frame_in_user_order(spark, data_dir, sf):
    folder = os.path.join(data_dir, sf)
    a = Archive(spark.read.parquet(os.path.join(folder, "run_files.parquet")))
    frames = {("xml", r.run_id, r.step): r for r in a.xml.collect()}
    for r in sorted(a.outcar_frames.where("complete").collect(), key=lambda r: (r.origin == "dft", r.block)):
        frames["outcar", r.run_id, r.step] = r
    symbols = {r.run_id: r.symbols for r in a.structures_and_rejects[0].collect()}
    resort = {r.run_id: r.resort for r in a.sorts.collect()}
    want = {}
    for r in a.results.collect():
        n, frame = len(r.forces), frames.get((r.source, r.run_id, r.step))
        order = resort.get(r.run_id)
        order = order if order and None not in order and sorted(order) == list(range(n)) else range(n)
        own = symbols.get(r.run_id)

        def user(values, order=order):
            return values and [values[i] for i in order]

        want[r.run_id, r.step] = (r.source, frame and frame.cell, user(own if own and len(own) == n else None), user(frame and frame.positions),
                                  r.free_energy, r.energy, user(r.forces))
    got = {(r.run_id, r.step): tuple(r)[2:] for r in jobs.run_trajectories(spark, folder).collect()}
    assert got == want and len(got) > 300


def poscar(species, counts, positions):
    return "\n".join(["made up", "1.0", "10 0 0", "0 10 0", "0 0 10", species, counts, "Cartesian", *(" ".join(map(str, p)) for p in positions)]) + "\n"


def runs(spark, tmp_path):
    """Runs made up for the test: converged, cut before its first OUTCAR frame, failed, without output."""
    pos, small, large = [(1.0, 2.0, 3.0), (4.0, 5.0, 6.0)], [(0.01, 0.0, 0.0), (-0.01, 0.0, 0.02)], [(1.0, 0.0, 0.0), (-1.0, 0.0, 0.0)]
    structure = poscar("H O", "1 1", pos)
    rows = [
        ("done", "poscar", structure), ("done", "sort", "1 1\n0 0\n"),
        ("done", "outcar", fx.outcar_text([fx.outcar_block(1, pos, large, -5.0, -5.1), fx.outcar_block(2, pos[::-1], small, -6.0, -6.1)])),
        ("cut", "poscar", structure), ("cut", "sort", "1 1\n0 1\n"), ("cut", "stdout", fx.stdout_text([(large, "-.5E+01", "-.5E+01", 2)], 2)),
        ("failed", "stdout", fx.stdout_text([(large, "-.5E+01", "-.5E+01", 2)], 2, exit_line="VASP exited with code 3")),
        ("silent", "poscar", structure), ("silent", "sort", "1 1\n0 0\n")]
    fx.run_files(spark, rows).write.parquet(os.path.join(tmp_path, "run_files.parquet"))
    return str(tmp_path)


def test_restart_plan(spark, tmp_path):
    folder = runs(spark, tmp_path)
    plan = {r.run_id: r for r in jobs.restart_plan(spark, folder).collect()}
    assert {k: (r.last_step, r.action, r.from_step) for k, r in plan.items()} == {
        "done": (2, "done", 2), "cut": (1, "restart", 0), "failed": (1, "failed", None), "silent": (None, "restart", 0)}
    assert plan["done"].max_component == 0.02 and plan["done"].symbols == ["O", "H"]
    assert plan["done"].positions == [[1.0, 2.0, 3.0], [4.0, 5.0, 6.0]]  # the frame lists them the other way round
    assert plan["cut"].symbols == ["H", "O"] and plan["silent"].positions == [[4.0, 5.0, 6.0], [1.0, 2.0, 3.0]]
    assert jobs.restart_plan(spark, folder, fmax=2.0).where("action = 'done'").count() == 3


def test_no_permutation_keeps_the_order(spark):
    rows = [("a", [0, 0]), ("b", [1, 0]), ("c", [1, 2]), ("d", None), ("e", [None, 0])]
    results = spark.createDataFrame([(r, 1, [[1.0, 0.0, 0.0], [2.0, 0.0, 0.0]]) for r, _ in rows], "run_id string, step int, forces array<array<double>>")
    sorts = spark.createDataFrame(rows, "run_id string, resort array<int>")
    got = defaultdict(list)
    for r in reconcile.restore_atom_order(results, sorts).orderBy("run_id", "atom_idx").collect():
        got[r.run_id, r.permuted].append(r.fx)
    assert got == {("b", True): [2.0, 1.0]} | {(r, False): [1.0, 2.0] for r in "acde"}


def test_ml_force_errors(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    a = Archive(spark.read.parquet(os.path.join(folder, "run_files.parquet")))
    symbols = {r.run_id: r.symbols for r in a.structures_and_rejects[0].collect()}
    pairs = defaultdict(dict)
    for r in a.outcar_frames.where("complete").orderBy("block").collect():
        pairs[r.run_id, r.step][r.origin] = r.forces
    errors, held = defaultdict(list), defaultdict(set)
    for (run, _), pair in pairs.items():
        if len(pair) == 2 and len(pair["ml"]) == len(pair["dft"]) == len(symbols.get(run, [])):
            for s, m, d in zip(symbols[run], pair["ml"], pair["dft"], strict=True):
                errors[s].append([x - y for x, y in zip(m, d, strict=True)])
                held[s].add(run)
    got = {r.element: r for r in jobs.ml_force_errors(spark, folder).collect()}
    assert got.keys() == errors.keys() != set()
    for s, rows in errors.items():
        flat = [x for r in rows for x in r]
        want = (len(rows), len(held[s]), sum(map(abs, flat)) / len(flat), math.sqrt(sum(x * x for x in flat) / len(flat)), max(map(math.hypot, *zip(*rows, strict=True))))
        assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(tuple(got[s])[1:], want, strict=True))


def test_trajectory_files_end_as_their_runs_do(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    checked = jobs.trajectory_end_check(spark, folder).collect()
    agree = [r for r in checked if r.energy_diff == 0 and r.force_diff == 0 and r.same_symbols]
    assert len({r.run_id for r in checked}) == len(checked) and len(agree) > len(checked) / 2
    assert all(r.energy_diff is None and r.force_diff is None and r.same_symbols is None for r in checked if not r.n_frames)

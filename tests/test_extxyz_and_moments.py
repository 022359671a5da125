"""Trajectory files and magnetic output against plain line-by-line readers, over the given
tables and over small files made up for the test."""

import os
import re
import shlex

import pytest

from simlake.operators.magnetism import magnetic_moments


def whole_lines(text):
    return [line.removesuffix("\r") for line in text.split("\n")[:-1]]


def plain_frames(text):
    lines, at, frames = whole_lines(text), 0, []
    while at < len(lines):
        try:
            n = int(lines[at])
            atoms = [line.split() for line in lines[at + 2 : at + 2 + n]]
            assert len(atoms) == n and at + 1 < len(lines)
            info = dict(item.split("=", 1) for item in shlex.split(lines[at + 1]) if "=" in item)
            place, start = {}, 0
            parts = info["Properties"].split(":")
            for name, width in zip(parts[::3], parts[2::3], strict=True):
                assert {"species": "1", "pos": "3", "forces": "3"}.get(name, width) == width
                place[name], start = start, start + int(width)

            def vectors(name):
                return [[float(a[place[name] + k]) for k in range(3)] for a in atoms] if name in place else None

            cell = [float(x) for x in info["Lattice"].split()] if "Lattice" in info else None
            pbc = [{"T": True, "F": False}[x] for x in info["pbc"].split()] if "pbc" in info else [cell is not None] * 3
            assert len(pbc) == 3 and (cell is None or len(cell) == 9)
            frames.append((cell and [cell[:3], cell[3:6], cell[6:]], pbc, [a[place["species"]] for a in atoms], vectors("pos"),
                           float(info["energy"]) if "energy" in info else None, vectors("forces")))
            at += n + 2
        except (AssertionError, KeyError, ValueError, IndexError):
            return frames, len(frames) + 1
    return frames, None


def plain_moments(text, resort):
    steps, step, table = {}, None, None
    for line in whole_lines(text or ""):
        if m := re.search(r"Iteration\s+(\d+)\s*\(\s*\d+\s*\)", line):
            step = steps.setdefault(int(m[1]), {"magmom": None, "magmoms": None, "dipole": None})
        if step is None:
            continue
        if "magnetization (x)" in line:
            table, step["magmoms"] = [], None
        elif table is not None:
            table.append(line)
            if len(table) > 3 and re.fullmatch(r"\s*-+\s*", line):
                step["magmoms"], table = [float(r.split()[-1]) for r in table[3:-1]], None
        if "number of electron" in line:
            after = line.partition("magnetization")[2].split()
            step["magmom"] = float(after[0]) if after else None
        if "dipolmoment" in line:
            step["dipole"] = [float(x) for x in line.partition("dipolmoment")[2].split()[:3]]
    for s in steps.values():
        if s["magmoms"] and resort and sorted(resort) == list(range(len(s["magmoms"]))):
            s["magmoms"] = [s["magmoms"][i] for i in resort]
    return {k: tuple(s.values()) for k, s in steps.items()}


@pytest.mark.parametrize("sf", ["sf0.01", "odd", "sf0.1"])
def test_moments_equal_a_plain_reader(spark, data_dir, sf):
    files = spark.read.parquet(os.path.join(data_dir, sf, "spin_outcars.parquet"))
    got = {(r.outcar_id, r.step): (r.magmom, r.magmoms, r.dipole) for r in magnetic_moments(files).collect()}
    assert got == {(f.outcar_id, k): v for f in files.collect() for k, v in plain_moments(f.text, f.resort).items()}


def test_moments_of_odd_files(spark):
    table = " magnetization (x)\n \n# of ion  tot\n-----\n  1  0.1 1.5\n  2  0.2 {}\n-----\ntot 2.0\n"
    step = "--- Iteration   {}(  1) ---\n"
    electrons = " number of electron  10.0 magnetization {}\n"
    texts = [
        None, "", electrons.format(2.0), step.format(1), step.format(1) + electrons.format(""), step.format(2) + electrons.format(1) + electrons.format("****"),
        step.format(1) + table.format("2.5") + step.format(1) + " dipolmoment 1 2 3 e\n",
        step.format(1) + table.format("2.5") + table.format("9")[:-17], step.format(3) + table.format("***") + table.format("7").replace("(x)", "(y)")]
    files = spark.createDataFrame([(i, "run", [1, 0] if i % 2 else [0, 0], t) for i, t in enumerate(texts)], "outcar_id long, run_id string, resort array<int>, text string")
    got = {(r.outcar_id, r.step): (r.magmom, r.magmoms, r.dipole) for r in magnetic_moments(files).collect()}
    empty = (None, None, None)
    assert got == {(3, 1): empty, (4, 1): empty, (5, 2): empty, (6, 1): (None, [1.5, 2.5], [1.0, 2.0, 3.0]), (7, 1): empty, (8, 3): (None, [1.5, None], None)}

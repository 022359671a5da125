"""Frames and reconciliation against plain-Python versions of the same rules."""

import os
import re

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows
from test_bruteforce import FOLDERS, NUM, complete_lines, current_files, num, sessions_of, trim, ENERGY, THREE, IONS
from simlake.plans import jobs

KB = -0.1 / 160.21766


def voigt_from_kb(v):
    return [x * KB for x in (v[0], v[1], v[2], v[4], v[5], v[3])]


def brute_xml(folder):
    rows = []
    for run, text in current_files(folder, "vasprun").items():
        for k, c in enumerate(re.findall(r"<calculation>(.*?)</calculation>", text, re.S)):
            sc = re.findall(r"<scstep>(.*?)</scstep>", c, re.S)
            own = re.sub(r"<scstep>.*?</scstep>", "", c, flags=re.S)

            def energy(t, name):
                m = re.search(rf'name="{name}">\s*({NUM})', t)
                return num(m.group(1)) if m else None

            def varray(t, name):
                m = re.search(rf'<varray name="{name}"\s*>(.*?)</varray>', t, re.S)
                if not m:
                    return None
                return [[num(x) for x in v.split()] for v in re.findall(r"<v>(.*?)</v>", m.group(1), re.S)]

            free = energy(own, "e_fr_energy")
            if sc:
                a, b = energy(sc[-1], "e_0_energy"), energy(sc[-1], "e_fr_energy")
                e = None if None in (free, a, b) else free + (a - b)
            else:
                e = energy(own, "e_0_energy")
            cell, st = varray(own, "basis"), varray(own, "stress")
            frac = varray(own, "positions")
            stress = None
            if st is not None and len(st) == 3:
                stress = [x * KB for x in (st[0][0], st[1][1], st[2][2], st[1][2], st[0][2], st[0][1])]
            pos = None
            if frac is not None and cell is not None:
                pos = [list(np.array(f) @ np.array(cell)) for f in frac]
            rows.append((run, k + 1, free, e, len(sc), stress, cell, pos, varray(own, "forces")))
    return pd.DataFrame(rows, columns=["run_id", "step", "free_energy", "energy", "n_scf", "stress", "cell",
                                       "positions", "forces"])


def brute_outcar(folder):
    rows = []
    for run, text in current_files(folder, "outcar").items():
        lines = complete_lines(text)
        starts = [k for k, l in enumerate(lines) if "FORCE on cell" in l]
        ionic = iteration = None
        ml_seen = 0
        marks = {}
        for k, l in enumerate(lines):
            m = re.search(r"Ionic step\s+(\d+)", l)
            if m:
                ionic = int(m.group(1))
            m = re.search(r"Iteration\s+(\d+)\s*\(\s*(\d+)\s*\)", l)
            if m:
                iteration = int(m.group(1))
            if k in set(starts):
                is_ml = "ML" in l and l.find("ML") < l.find("FORCE")
                if is_ml:
                    ml_seen += 1
                marks[k] = (is_ml, ml_seen if is_ml else (ionic if ionic is not None else iteration))
        for a, k in enumerate(starts):
            end = starts[a + 1] if a + 1 < len(starts) else len(lines)
            blk = lines[k:end]
            is_ml, step = marks[k]

            def first_index(pred, lo=0):
                return next((i for i in range(lo, len(blk)) if pred(blk[i])), None)

            kb = first_index(lambda l: "in kB" in l)
            stress = None
            if kb is not None:
                vals = [num(x) for x in re.findall(f"({NUM})", blk[kb].split("in kB", 1)[1])]
                stress = voigt_from_kb(vals) if len(vals) == 6 and None not in vals else None
            dl = first_index(lambda l: "direct lattice vectors" in l)
            only = re.compile(rf"^{NUM}(?:\s+{NUM})*$")
            cell = None
            if dl is not None:
                cr = [blk[i] for i in range(dl + 1, min(dl + 4, len(blk))) if only.match(trim(blk[i]))]
                cell = [[num(x) for x in trim(r).split()][:3] for r in cr] or None
            p = first_index(lambda l: trim(l).startswith("POSITION"))
            atoms, r2 = [], None
            if p is not None:
                rules = [i for i in range(p + 1, len(blk)) if re.match(r"^-{5,}$", trim(blk[i]))]
                if rules:
                    r1 = rules[0]
                    r2 = rules[1] if len(rules) > 1 else None
                    hi = r2 if r2 is not None else len(blk)
                    atoms = [[num(x) for x in trim(blk[i]).split()] for i in range(r1 + 1, hi) if only.match(trim(blk[i]))]
            fe = first_index(lambda l: "FREE ENERGIE" in l)
            free = e0 = None
            if fe is not None:
                t = first_index(lambda l: re.search(rf"TOTEN\s*=\s*({NUM})", l) is not None, fe + 1)
                s0 = first_index(lambda l: re.search(rf"energy\(sigma->0\)\s*=\s*({NUM})", l) is not None, fe + 1)
                free = num(re.search(rf"TOTEN\s*=\s*({NUM})", blk[t]).group(1)) if t is not None else None
                e0 = num(re.search(rf"energy\(sigma->0\)\s*=\s*({NUM})", blk[s0]).group(1)) if s0 is not None else None
            complete = (step is not None and free is not None and e0 is not None and stress is not None
                        and cell is not None and len(cell) == 3 and all(len(c) == 3 and None not in c for c in cell)
                        and r2 is not None and len(atoms) > 0 and all(len(v) == 6 and None not in v for v in atoms))
            rows.append((run, step, k + 1, "ml" if is_ml else "dft", free, e0, stress, cell,
                         [v[:3] for v in atoms], [v[3:6] for v in atoms], complete))
    df = pd.DataFrame(rows, columns=["run_id", "step", "fc_line", "origin", "free_energy", "energy", "stress",
                                     "cell", "positions", "forces", "complete"])
    df["block"] = df.groupby(["run_id", "step"], dropna=False)["fc_line"].rank(method="first").astype(int)
    return df.drop(columns=["fc_line"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_xml_frames(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    assert_same_rows(jobs.xml_frames(spark, path), brute_xml(path), ["run_id", "step"], tol=1e-9)


@pytest.mark.parametrize("folder", FOLDERS)
def test_outcar_frames(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    want = brute_outcar(path)
    got = jobs.outcar_frames(spark, path)
    got = got.select("run_id", "step", "block", "origin", "free_energy", "energy", "stress", "cell", "positions",
                     "forces", "complete")
    want = want[want.step.notna()]
    assert_same_rows(got.filter("step is not null"), want, ["run_id", "step", "block"], tol=1e-9)


def brute_mlff(folder):
    on = {}
    for run, text in current_files(folder, "incar").items():
        vals = {}
        for l in complete_lines(text):
            body = re.sub(r"[!#].*$", "", l)
            if "=" in body:
                k, v = body.split("=", 1)
                if k.strip(" ").lower():
                    vals[k.strip(" ").lower()] = v.strip(" ")
        v = vals.get("ml_lmlff")
        on[run] = v is not None and v.replace(".", "").upper() in ("T", "TRUE")
    return on


def brute_stdout_frames(folder):
    from test_bruteforce import brute_stdout_forces
    forces = brute_stdout_forces(folder)
    out = {}
    for run, text in current_files(folder, "stdout").items():
        lines = complete_lines(text)
        sess = sessions_of(lines)
        last = max(sess) if sess else 1
        for k, (l, s) in enumerate(zip(lines, sess)):
            m = ENERGY.match(trim(l))
            if m and s == last:
                out[(run, int(m.group(1)))] = {"free": num(m.group(2)), "e0": num(m.group(3)), "forces": None,
                                               "complete": False}
        f = forces[(forces.run_id == run) & (forces.session == last) & forces.step.notna()]
        for step, grp in f.groupby("step"):
            blk = grp[grp.block_line == grp.block_line.max()].sort_values("atom_idx")
            key = (run, int(step))
            if key in out:
                out[key]["forces"] = blk[["fx", "fy", "fz"]].values.tolist()
                out[key]["complete"] = bool(blk.complete.iloc[0]) and out[key]["free"] is not None
    return out


def brute_results(folder):
    mlff = brute_mlff(folder)
    xml = brute_xml(folder)
    oc = brute_outcar(folder)
    so = brute_stdout_frames(folder)
    cand = {}
    for r in xml.itertuples():
        if mlff.get(r.run_id):
            continue
        ok = r.free_energy is not None and r.energy is not None and r.forces is not None and len(r.forces) > 0
        if ok:
            cand.setdefault((r.run_id, r.step), {})["xml"] = ("dft", r.free_energy, r.energy, r.forces, r.stress)
    oc = oc[oc.complete & oc.step.notna()]
    for (run, step), grp in oc.groupby(["run_id", "step"]):
        grp = grp.assign(dft=grp.origin == "dft").sort_values(["dft", "block"])
        b = grp.iloc[-1]
        cand.setdefault((run, int(step)), {})["outcar"] = (b.origin, b.free_energy, b.energy, b.forces, b.stress)
    for key, v in so.items():
        if v["complete"]:
            cand.setdefault(key, {})["stdout"] = ("dft", v["free"], v["e0"], v["forces"], None)
    rows = []
    for (run, step), c in cand.items():
        src = next(s for s in ("xml", "outcar", "stdout") if s in c)
        origin, free, e0, forces, _ = c[src]
        stress, ssrc = None, None
        for s in ("xml", "outcar"):
            if s in c and c[s][4] is not None:
                stress, ssrc = c[s][4], s
                break
        rows.append((run, step, src, origin, free, e0, [list(map(float, v)) for v in forces], stress, ssrc))
    return pd.DataFrame(rows, columns=["run_id", "step", "source", "origin", "free_energy", "energy", "forces",
                                       "stress", "stress_source"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_reconciled_and_final_results(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    want = brute_results(path)
    assert_same_rows(jobs.reconcile_step_results(spark, path), want, ["run_id", "step"], tol=1e-9)
    final = want.sort_values("step").groupby("run_id").tail(1).drop(columns=["stress_source"])
    assert_same_rows(jobs.final_results(spark, path), final, ["run_id"], tol=1e-9)

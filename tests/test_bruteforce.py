"""Jobs against plain-Python versions of the same rules, over whole test tables."""

import os
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows
from simlake.plans import jobs

NUM = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[EeDd][-+]?\d+)?"
ENERGY = re.compile(rf"^([-+]?\d+)\s+F=\s*({NUM})\s+E0=\s*({NUM})")
THREE = re.compile(rf"^{NUM}\s+{NUM}\s+{NUM}$")
IONS = re.compile(r"types and\s+(\d+)\s+ions")
EXIT = re.compile(r"VASP exited with code\s+([-+]?\d+)")
ITER = re.compile(r"Iteration\s+(\d+)\s*\(\s*(\d+)\s*\)")
DE = re.compile(rf"total energy-change \(2\. order\)\s*:\s*({NUM})\s*\(\s*({NUM})\s*\)")
TOTEN = re.compile(rf"TOTEN\s*=\s*({NUM})")
LOOP = re.compile(rf"LOOP\+:\s*cpu time\s*({NUM})\s*:\s*real time\s*({NUM})")
CPU = re.compile(rf"Total CPU time used \(sec\):\s*({NUM})")
WALL = re.compile(rf"Elapsed time \(sec\):\s*({NUM})")

FOLDERS = ["sf0.01", "odd"]


def num(s):
    try:
        v = float(s.strip().replace("D", "E").replace("d", "E"))
    except ValueError:
        return None
    return None if (v != v or v in (float("inf"), float("-inf"))) else v


def trim(s):
    return s.strip(" ")


def current_files(folder, kind):
    t = pq.read_table(os.path.join(folder, "run_files.parquet")).to_pandas()
    t = t[t.kind == kind].sort_values(["modified_at", "file_id"]).groupby("run_id").tail(1)
    return {r.run_id: r.text for r in t.itertuples() if r.text is not None}


def complete_lines(text, keep_fragment=False):
    parts = text.split("\n")
    if keep_fragment:
        parts = parts if parts[-1] != "" else parts[:-1]
    else:
        parts = parts[:-1]
    return [p[:-1] if p.endswith("\r") else p for p in parts]


def sessions_of(lines):
    out, s = [], 0
    for line in lines:
        if trim(line).startswith("vasp."):
            s += 1
        out.append(max(s, 1))
    return out


def brute_stdout_forces(folder):
    rows = []
    for run, text in current_files(folder, "stdout").items():
        lines = complete_lines(text)
        sess = sessions_of(lines)
        ions = {}
        for line, s in zip(lines, sess):
            m = IONS.search(line)
            if m and "POSCAR found :" in line:
                ions[s] = int(m.group(1))
        i = 0
        while i < len(lines):
            if trim(lines[i]) == "FORCES:":
                marker, s = i, sess[i]
                block = []
                j = i + 1
                while j < len(lines) and THREE.match(trim(lines[j])):
                    block.append([num(x) for x in trim(lines[j]).split()])
                    j += 1
                step = None
                for k in range(j, len(lines)):
                    if sess[k] != s:
                        break
                    if trim(lines[k]).startswith("vasp."):
                        break
                    m = ENERGY.match(trim(lines[k]))
                    if m:
                        step = int(m.group(1))
                        break
                n = ions.get(s)
                for a, v in enumerate(block):
                    rows.append((run, s, marker + 1, step, a, v[0], v[1], v[2], n, n is not None and len(block) == n))
                i = j
            else:
                i += 1
    return pd.DataFrame(rows, columns=["run_id", "session", "block_line", "step", "atom_idx", "fx", "fy", "fz",
                                       "n_atoms", "complete"])


def brute_sessions(folder):
    rows = []
    for run, text in current_files(folder, "stdout").items():
        lines = complete_lines(text, keep_fragment=True)
        sess = sessions_of(lines)
        by = defaultdict(list)
        for k, (line, s) in enumerate(zip(lines, sess)):
            by[s].append((k + 1, line))
        for s, ls in by.items():
            codes = [int(EXIT.search(l).group(1)) for _, l in ls if EXIT.search(l)]
            code = codes[-1] if codes else None
            rows.append((run, s, ls[0][0], ls[-1][0], sum(1 for _, l in ls if ENERGY.match(trim(l))), code,
                         "clean" if code == 0 else ("failed" if code is not None else "unknown")))
    return pd.DataFrame(rows, columns=["run_id", "session", "first_line", "last_line", "n_steps", "exit_code",
                                       "outcome"])


def brute_cycles(folder):
    rows = []
    for run, text in current_files(folder, "stdout").items():
        cyc, prev = [], None
        for k, line in enumerate(complete_lines(text)):
            m = re.match(r"^DAV:\s*(\d+)", line)
            if not m:
                continue
            n = int(m.group(1))
            if prev is None or n <= prev:
                cyc.append([k + 1, 0, None])
            cyc[-1][1] += 1
            cyc[-1][2] = n
            prev = n
        rows += [(run, c + 1, f, n, last) for c, (f, n, last) in enumerate(cyc)]
    return pd.DataFrame(rows, columns=["run_id", "cycle", "first_line", "n_scf", "last_n"])


def brute_outcar_scf(folder):
    rows = []
    for run, text in current_files(folder, "outcar").items():
        lines = complete_lines(text)
        its = [k for k, l in enumerate(lines) if ITER.search(l)]
        for a, k in enumerate(its):
            end = its[a + 1] if a + 1 < len(its) else len(lines)
            m = ITER.search(lines[k])
            e = de = de2 = None
            for l in lines[k + 1:end]:
                if e is None and TOTEN.search(l):
                    e = num(TOTEN.search(l).group(1))
                if de is None and DE.search(l):
                    de, de2 = num(DE.search(l).group(1)), num(DE.search(l).group(2))
            rows.append((run, "outcar", k + 1, int(m.group(1)), int(m.group(2)), e, de, de2))
    return pd.DataFrame(rows, columns=["run_id", "source", "line_no", "step", "iteration", "energy", "d_energy",
                                       "d_eps"])


def brute_timings(folder):
    rows = []
    t = pq.read_table(os.path.join(folder, "run_files.parquet")).to_pandas()
    texts = current_files(folder, "outcar")
    for run in set(t[t.kind == "outcar"].run_id):
        lines = complete_lines(texts.get(run) or "")
        loops = [LOOP.search(l) for l in lines if LOOP.search(l)]
        cpu = [num(CPU.search(l).group(1)) for l in lines if CPU.search(l)]
        wall = [num(WALL.search(l).group(1)) for l in lines if WALL.search(l)]
        c, w = (cpu[-1] if cpu else None), (wall[-1] if wall else None)
        if not loops:
            rows.append((run, 0, None, None, c, w))
        rows += [(run, k + 1, num(m.group(2)), num(m.group(1)), c, w) for k, m in enumerate(loops)]
    return pd.DataFrame(rows, columns=["run_id", "loop_no", "loop_s", "loop_cpu_s", "cpu_s", "wall_s"])


def brute_changes(folder, tol=1e-8):
    g = pq.read_table(os.path.join(folder, "geometries.parquet")).to_pandas().sort_values(["series_id", "seq"])
    rows = []
    for _, grp in g.groupby("series_id"):
        anchor = None
        for r in grp.itertuples():
            pos = np.array([list(p) for p in r.positions], dtype=float)
            cell = None if r.cell is None else np.array([list(c) for c in r.cell], dtype=float)
            sym, pbc = list(r.symbols), [bool(x) for x in r.pbc]
            if anchor is None:
                anchor = (r.structure_id, sym, cell, pbc, pos)
                rows.append((r.structure_id, r.series_id, r.seq, "recompute", [], None))
                continue
            aid, asym, acell, apbc, apos = anchor
            if sym != asym:
                rows.append((r.structure_id, r.series_id, r.seq, "invalid", [], aid))
                continue
            ch = []
            if pos.shape != apos.shape or (pos.size and np.max(np.abs(pos - apos)) > 1e-15):
                ch.append("positions")
            if (cell is None) != (acell is None) or (cell is not None and (
                    cell.shape != acell.shape or np.max(np.abs(cell - acell)) >= tol)):
                ch.append("cell")
            if pbc != apbc:
                ch.append("pbc")
            if ch:
                anchor = (r.structure_id, sym, cell, pbc, pos)
            rows.append((r.structure_id, r.series_id, r.seq, "recompute" if ch else "reuse", ch, aid))
    return pd.DataFrame(rows, columns=["structure_id", "series_id", "seq", "action", "changed", "anchor_id"])


def brute_cpu(folder, names=("vasp_std",)):
    t = pq.read_table(os.path.join(folder, "top_captures.parquet")).to_pandas()
    rows = []
    for r in t.itertuples():
        lines = r.text.split("\n")
        tops = [k for k, l in enumerate(lines) if l.startswith("top")]
        for s in range(len(tops) - 1):
            for l in lines[tops[s]:tops[s + 1]]:
                if not any(n in l for n in names):
                    continue
                f = l.split()
                pid = int(f[0]) if f and re.fullmatch(r"[-+]?\d+", f[0]) else None
                cpu = num(f[-4]) if len(f) >= 4 else None
                if pid is None or cpu is None:
                    continue
                rows.append((r.capture_id, s, s * r.interval_s, pid, f[-1], cpu))
    return pd.DataFrame(rows, columns=["capture_id", "snapshot", "t", "pid", "name", "cpu"])


CASES = [
    ("stdout_forces", brute_stdout_forces, ["run_id", "block_line", "atom_idx"]),
    ("sessionize_log", brute_sessions, ["run_id", "session"]),
    ("segment_scf_cycles", brute_cycles, ["run_id", "cycle"]),
    ("run_timings", brute_timings, ["run_id", "loop_no"]),
    ("detect_changes", brute_changes, ["structure_id"]),
    ("cpu_samples", brute_cpu, ["capture_id", "snapshot", "pid", "name"]),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,brute,key", CASES, ids=[c[0] for c in CASES])
def test_matches_brute_force(spark, data_dir, folder, name, brute, key):
    path = os.path.join(data_dir, folder)
    assert_same_rows(getattr(jobs, name)(spark, path), brute(path), key)


@pytest.mark.parametrize("folder", FOLDERS)
def test_outcar_iterations_match_brute_force(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    got = jobs.scf_iterations(spark, path).filter("source = 'outcar'")
    assert_same_rows(got, brute_outcar_scf(path), ["run_id", "source", "line_no"])

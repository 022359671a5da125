"""Small run directories written for the tests; all text is made up, in the layout the
program prints."""

from __future__ import annotations

import datetime as dt

RUN_FILES_DDL = ("file_id bigint, run_id string, kind string, path string, n_bytes bigint, "
                 "modified_at timestamp, text string")

T0 = dt.datetime(2026, 1, 5, 12, 0, 0)


def run_files(spark, rows):
    """rows: (run_id, kind, text) or (run_id, kind, text, minutes_after_t0, file_id)."""
    out = []
    for k, r in enumerate(rows):
        run_id, kind, text = r[:3]
        minutes = r[3] if len(r) > 3 else 0
        fid = r[4] if len(r) > 4 else k + 1
        out.append((fid, run_id, kind, f"{run_id}/{kind}", None if text is None else len(text),
                    T0 + dt.timedelta(minutes=minutes), text))
    return spark.createDataFrame(out, RUN_FILES_DDL)


def dav(n, e=-10.0):
    return f"DAV: {n:3d}    {e:.12E}   -0.10000E-02   -0.10000E-02    16   0.100E-01"


def stdout_step(step, forces, free, e0, n_scf=2):
    lines = [dav(i + 1) for i in range(n_scf)]
    lines.append("FORCES:")
    lines += [f"    {x:.7f}    {y:.7f}    {z:.7f}" for x, y, z in forces]
    lines.append(f"   {step} F= {free} E0= {e0}  d E =-.100000E+02")
    return lines


def stdout_text(steps, n_atoms, banner="vasp.6.3.0 18Jan22 (build Jan 1 2022) complex", exit_line=None,
                echo=True):
    lines = [" running on    8 total cores", f" {banner}",
             f" POSCAR found :  1 types and       {n_atoms} ions", " entering main loop"]
    for k, (forces, free, e0, n_scf) in enumerate(steps):
        lines += stdout_step(k + 1, forces, free, e0, n_scf)
        lines.append("POSITIONS: reading from stdin")
        if echo:
            lines += [f"     0.{k + 1}000000     0.2000000     0.3000000" for _ in range(n_atoms)]
    if exit_line:
        lines.append(exit_line)
    return "\n".join(lines) + "\n"


def outcar_block(ionic, positions, forces, free, e0, kb=(1.0, 2.0, 3.0, 4.0, 5.0, 6.0), ml=False):
    tag = "ML " if ml else ""
    rows = [f"   {p[0]:.5f}   {p[1]:.5f}   {p[2]:.5f}     {f[0]:.6f}   {f[1]:.6f}   {f[2]:.6f}"
            for p, f in zip(positions, forces)]
    head = [] if ml else [f"--------------------------------------- Ionic step        {ionic}  ------",
                          f"--------------------------------------- Iteration      {ionic}(   1)  ------",
                          "  free energy    TOTEN  =       -9.0 eV",
                          "  total energy-change (2. order) :-0.1E-05  (-0.1E-05)"]
    return head + [
        f"  {tag}FORCE on cell =-STRESS in cart. coord.  units (eV):",
        "  in kB " + "  ".join(f"{v:.5f}" for v in kb),
        "      direct lattice vectors                 reciprocal lattice vectors",
        "    10.000000000  0.000000000  0.000000000     0.1 0.0 0.0",
        "     0.000000000 10.000000000  0.000000000     0.0 0.1 0.0",
        "     0.000000000  0.000000000 10.000000000     0.0 0.0 0.1",
        f" POSITION                                       TOTAL-FORCE (eV/Angst){' (ML)' if ml else ''}",
        " -----------------------------------------------------------------------------------",
        *rows,
        " -----------------------------------------------------------------------------------",
        f"  {'ML ' if ml else ''}FREE ENERGIE OF THE ION-ELECTRON SYSTEM (eV)",
        "  ---------------------------------------------------",
        f"  free  energy {'ML ' if ml else '  '}TOTEN  =       {free} eV",
        "",
        f"  {'ML ' if ml else ''}energy  without entropy=       {free}  energy(sigma->0) =       {e0}",
        "     LOOP+:  cpu time    1.5000: real time    2.0000",
    ]


def outcar_text(blocks, footer=False):
    lines = [" vasp.6.3.0 18Jan22 (build Jan 1 2022) complex", "   EDIFF  = 1.0E-04   stopping-criterion for ELM"]
    for b in blocks:
        lines += b
    if footer:
        lines += ["                  Total CPU time used (sec):       10.000",
                  "                            Elapsed time (sec):       12.500"]
    return "\n".join(lines) + "\n"

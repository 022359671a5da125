"""Quality, settings, cost and force figures of small hand-written runs, worked out by hand."""

import pytest

from fixtures import outcar_block, outcar_text, run_files, stdout_text
from simlake.functions import text as T
from simlake.operators import quality, reconcile, stdout, sweeps
from simlake.plans.archive import Archive

F1 = [(0.1, -0.2, 0.3), (-0.4, 0.5, -0.6)]
F2 = [(0.01, -0.02, 0.03), (-0.04, 0.05, -0.06)]
POS = [(1.0, 1.0, 1.0), (2.0, 2.0, 2.0)]


@pytest.fixture(scope="module")
def archive(spark):
    """r1: stdout is a step ahead of OUTCAR; r2: settings only; r3: lattice input refused;
    r4: unreadable and empty files."""
    two = stdout_text([(F1, "-10.0", "-11.0", 3), (F2, "-12.0", "-13.0", 2)], n_atoms=2)
    return Archive(run_files(spark, [
        ("r1", "stdout", two + "VASP exited with code 0\n"),
        ("r1", "outcar", outcar_text([outcar_block(1, POS, F1, -10.0, -11.0)], footer=True)),
        ("r1", "sort", "1 1\n0 0\n"),
        ("r2", "incar", "ENCUT = 400\nIBRION = 2 ! comment\nISYM = 2\nNSW = 1\n"),
        ("r2", "kpoints", "mesh\n0\nGamma\n 2 1 2\n"),
        ("r2", "saved_params", '{"encut": 450, "custom": {"LREAL": "Auto"}}'),
        ("r2", "overrides", '{"nsw": 50}'),
        ("r3", "stdout", two + "ERROR: lattice\n"),
        ("r3", "outcar", outcar_text([outcar_block(1, POS, F1, -10.0, -11.0), outcar_block(2, POS, F2, -12.0, -13.0)])),
        ("r4", "stdout", None), ("r4", "poscar", "")]))


def test_audit_and_grades(archive):
    names = ["xml_ok", "outcar_ok", "stdout_ok", "lattice_ok", "xml_steps", "outcar_steps", "stdout_steps",
             "steps_behind_xml", "steps_behind_outcar", "steps_behind_stdout"]
    got = {r.run_id: [r[n] for n in names] for r in archive.audit.collect()}
    nothing = [False] * 4 + [0] * 6
    assert got == {"r1": [False, False, True, True, 0, 1, 2, 2, 1, 0], "r2": nothing,
                   "r3": [False, True, True, False, 0, 2, 2, 2, 0, 0], "r4": nothing}
    grades = {r.run_id: (r.grade, r.lattice_grade) for r in quality.grade_runs(archive.audit).collect()}
    assert grades == {"r1": ("minimal_support", "all_pass"), "r2": ("incompatible", "incompatible"),
                      "r3": ("partial_pass", "incompatible"), "r4": ("incompatible", "incompatible")}


def test_rejects_name_unreadable_and_empty_files(archive):
    rejects = archive.rejects()
    assert {(r.run_id, r.kind, r.reason) for r in rejects.collect()} == {("r4", "stdout", "unreadable"), ("r4", "poscar", "malformed")}
    report = {(r.kind, r.reason): (r.n_rows, r.n_runs) for r in quality.reject_report(rejects, rejects).collect()}
    assert report == {("stdout", "unreadable"): (2, 1), ("poscar", "malformed"): (2, 1)}
    audited = quality.run_quality_audit(archive.run_files, quality.grade_runs(archive.audit), archive.audit, rejects)
    got = {r.run_id: (r.max_lag, r.n_rejects, r.n_copies, r.stale_outcar) for r in audited.collect()}
    assert got == {"r1": (2, 0, 0, False), "r2": (0, 0, 0, False), "r3": (2, 0, 0, False), "r4": (0, 2, 0, False)}


def test_settings_take_the_highest_layer(archive):
    merged = quality.merge_params(archive.layers).filter("run_id = 'r2'").collect()
    assert {r.key: (r.value, r.layer, r.conflict) for r in merged} == {
        "encut": ("450", "saved_params", False), "lreal": ("Auto", "saved_params", False),
        "nsw": ("50", "overrides", False), "isym": ("2", "incar", False), "kpts": ("2,1,2", "kpoints", False),
        "ibrion": ("-1", "mandatory", True), "potim": ("0", "mandatory", False), "iwavpr": ("11", "mandatory", False),
        "interactive": ("true", "mandatory", False), "ediffg": ("0", "mandatory", False), "isif": ("3", "mandatory", False)}
    wrong = quality.validate_params(archive.layers).filter("run_id = 'r2'").collect()
    assert {(r.rule, r.key, r.found, r.severity) for r in wrong} == {
        ("mandatory", "ibrion", "2", "warning"), ("isym_positive", "isym", "2", "warning")}


def test_force_statistics_and_first_converged_step(archive):
    stats = {r.step: r for r in archive.force_stats.filter("run_id = 'r1'").collect()}
    assert stats[1].n_atoms == 2 and stats[1].max_component == pytest.approx(0.6)
    assert stats[1].max_norm == pytest.approx(0.77 ** 0.5) and stats[1].net_force == pytest.approx(0.27 ** 0.5)
    assert stats[2].max_stress is None and stats[1].max_stress == pytest.approx(0.6 / 160.21766)
    first = reconcile.first_converged_step(archive.force_stats, archive.scf_steps, fmax=0.06)
    assert {r.run_id: (r.step, r.scf_to_reach) for r in first.collect()} == {"r1": (2, 1), "r3": (2, 2)}
    never = reconcile.first_converged_step(archive.force_stats, archive.scf_steps, fmax=0.06, measure="norm")
    assert {r.run_id: r.step for r in never.collect()} == {"r1": None, "r3": None}


def test_atom_order_is_restored_only_with_a_fitting_sort_file(spark):
    results = spark.createDataFrame([(r, 1, [[float(i)] * 3 for i in range(3)]) for r in ("a", "b", "c")],
                                    "run_id string, step int, forces array<array<double>>")
    sorts = spark.createDataFrame([("a", [2, 0, 1], [1, 2, 0]), ("b", [0, 1], [0, 1])],
                                  "run_id string, sort array<int>, resort array<int>")
    rows = reconcile.restore_atom_order(results, sorts).orderBy("run_id", "atom_idx").collect()
    assert [(r.run_id, r.fx, r.permuted) for r in rows] == [
        ("a", 1.0, True), ("a", 2.0, True), ("a", 0.0, True), *[(x, float(i), False) for x in "bc" for i in range(3)]]


def test_run_summary_and_its_union_with_sweep_results(spark, archive):
    got = {r.run_id: tuple(r)[1:] for r in archive.summary().collect()}
    assert got["r1"] == (-12.0, 2, 1, 2.0, 10.0, 12.5, 1, "clean")
    assert got["r3"] == (-12.0, 2, 2, 4.0, None, None, 1, "unknown") and "r2" not in got
    sweep = spark.createDataFrame([("s1", "Cu", 1, "bfgs", -1.0, 3, 9, 2.5, None)] * 2,
                                  "run_id string, system string, sample int, method string, energy double, n_steps int, "
                                  "n_scf int, wall_s double, error string")
    both = sweeps.union_results(sweep, archive.summary()).filter("run_id in ('s1', 'r1')").orderBy("run_id").collect()
    assert [(r.origin, r.run_id, r.system, r.n_scf) for r in both] == [("archive", "r1", None, 1)] + [("sweep", "s1", "Cu", 9)] * 2


def test_only_the_dummy_step_of_a_clean_stop_is_dropped(spark):
    steps = [(F1, "-10.0", "-11.0", 1), (F2, "-12.0", "-13.0", 2), (F2, "-12.0", "-13.0", 1)]
    plain = stdout_text(steps, n_atoms=2)
    lines = Archive(run_files(spark, [("kept", "stdout", plain), ("cut", "stdout", plain + "hard stop encountered!\n")])).lines
    rows = stdout.drop_shutdown_steps(lines).orderBy("run_id", "step").collect()
    assert [(r.run_id, r.step, r.n_scf) for r in rows] == [("cut", 1, 1), ("cut", 2, 2), ("kept", 1, 1), ("kept", 2, 2), ("kept", 3, 1)]


def test_ml_frames_against_dft_frames(spark):
    close = [(0.1, -0.2, 0.3), (-0.4, 0.5, -0.57)]
    text = outcar_text([outcar_block(1, POS, F1, -10.0, -11.0), outcar_block(0, POS, close, -10.005, -11.0, ml=True)])
    a = Archive(run_files(spark, [("r1", "outcar", text)]))
    r = reconcile.compare_frames(a.outcar_frames).collect()[0]
    assert (r.energy_error, r.force_error, r.stress_error, r.passed) == (pytest.approx(0.005), pytest.approx(0.03), 0.0, True)
    n = reconcile.ml_frame_counts(a.lines, a.outcar_frames, a.results).collect()[0]
    assert (n.dft_frames, n.ml_frames, n.dft_steps + n.ml_steps) == (1, 1, 1)


def test_each_number_of_a_line_is_parsed_once(spark, capsys):
    lines = spark.createDataFrame([(" 1.5D+01 -.5 nan 1e999 x",)], "line string").select(T.numbers("line").alias("v"))
    lines.explain()
    assert capsys.readouterr().out.count(" as double)") == 1
    assert lines.first().v == [15.0, -0.5, None, None, None]

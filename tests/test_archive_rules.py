"""Archive extraction and reconciliation on hand-written run directories."""

from pyspark.sql import functions as F

from fixtures import T0, outcar_block, outcar_text, run_files, stdout_text
from simlake.operators import outcar, quality, reconcile, stdout, telemetry
from simlake.plans.archive import Archive
from simlake.sources import archive as src
from simlake.sources import inputs

F1 = [(0.1, -0.2, 0.3), (-0.4, 0.5, -0.6)]
F2 = [(0.01, -0.02, 0.03), (-0.04, 0.05, -0.06)]
POS = [(1.0, 1.0, 1.0), (2.0, 2.0, 2.0)]


def test_stale_outcar_reports_later_stdout_step(spark):
    out = stdout_text([(F1, "-.10E+02", "-.11E+02", 3), (F2, "-.12E+02", "-.13E+02", 2)], n_atoms=2)
    oc = outcar_text([outcar_block(1, POS, F1, -10.0, -11.0)])
    a = Archive(run_files(spark, [("r1", "stdout", out), ("r1", "outcar", oc)]))
    res = {r.step: r for r in a.results.collect()}
    assert res[1].source == "outcar" and res[1].stress is not None
    assert res[2].source == "stdout" and res[2].stress is None
    assert abs(res[2].free_energy + 12.0) < 1e-12
    final = reconcile.final_results(a.results).collect()
    assert [(r.run_id, r.step, r.source) for r in final] == [("r1", 2, "stdout")]
    fr = reconcile.archive_final_results(reconcile.final_results(a.results)).collect()[0]
    assert abs(fr.max_force - 0.06) < 1e-9


def test_cut_stdout_ignores_unterminated_line(spark):
    out = stdout_text([(F1, "-.10E+02", "-.11E+02", 3)], n_atoms=2) + "   2 F= -.12E+02 E0= -.1"
    a = Archive(run_files(spark, [("r1", "stdout", out)]))
    e = stdout.stdout_energies(a.lines).collect()
    assert [r.step for r in e] == [1]
    assert abs(e[0].free_energy + 10.0) < 1e-12 and abs(e[0].energy + 11.0) < 1e-12


def test_echoed_positions_are_not_forces(spark):
    out = stdout_text([(F1, "-10.0", "-11.0", 1), (F2, "-12.0", "-13.0", 1)], n_atoms=2)
    f = stdout.stdout_forces(Archive(run_files(spark, [("r1", "stdout", out)])).lines)
    rows = f.orderBy("block_line", "atom_idx").collect()
    assert len(rows) == 4
    assert [r.step for r in rows] == [1, 1, 2, 2]
    assert all(r.complete for r in rows)
    assert (rows[2].fx, rows[2].fz) == (0.01, 0.03)


def test_sessions_split_on_banner_and_exit_code(spark):
    s1 = stdout_text([(F1, "-10.0", "-11.0", 1)], n_atoms=2, exit_line="VASP exited with code 0")
    s2 = stdout_text([(F2, "-12.0", "-13.0", 1)], n_atoms=2, exit_line="VASP exited with code 3 glued text")
    s3 = stdout_text([(F2, "-12.0", "-13.0", 1)], n_atoms=2)
    a = Archive(run_files(spark, [("r1", "stdout", s1 + s2 + s3)]))
    sess = {r.session: r for r in stdout.sessionize_log(a.lines).collect()}
    assert [sess[k].outcome for k in (1, 2, 3)] == ["clean", "failed", "unknown"]
    assert sess[2].exit_code == 3 and sess[1].n_steps == 1
    assert sess[1].last_line + 1 == sess[2].first_line


def test_scf_cycles_restart_whenever_counter_does_not_grow(spark):
    lines = ["DAV:   1  -1.0E+00 -1.0E-01 -1.0E-01 1 1", "DAV:   2  -1.0E+00 -1.0E-01 -1.0E-01 1 1",
             "DAV:   3  -1.0E+00 -1.0E-01 -1.0E-01 1 1", "DAV:   1  -1.0E+00 -1.0E-01 -1.0E-01 1 1",
             "DAV:   1  -1.0E+00 -1.0E-01 -1.0E-01 1 1", "DAV:   2  -1.0E+00 -1.0E-01 -1.0E-01 1 1"]
    a = Archive(run_files(spark, [("r1", "stdout", "\n".join(lines) + "\n")]))
    cyc = stdout.segment_scf_cycles(a.lines).orderBy("cycle").collect()
    assert [r.n_scf for r in cyc] == [3, 1, 2]
    cum = stdout.cumulative_scf(stdout.segment_scf_cycles(a.lines)).orderBy("call").collect()
    assert [(r.call, r.cum_scf) for r in cum] == [(0, 0), (1, 3), (2, 4), (3, 6)]


def test_outcar_ml_blocks_take_their_own_step(spark):
    blocks = outcar_block(1, POS, F1, -10.0, -11.0) + outcar_block(0, POS, F2, -10.5, -11.5, ml=True) \
        + outcar_block(0, POS, F2, -12.5, -13.5, ml=True)
    a = Archive(run_files(spark, [("r1", "outcar", outcar_text([blocks], footer=True))]))
    fr = a.outcar_frames.orderBy("fc_line").collect()
    assert [(r.step, r.origin, r.complete) for r in fr] == [(1, "dft", True), (1, "ml", True), (2, "ml", True)]
    # Stress: kB in file order XX YY ZZ XY YZ ZX, out as xx yy zz yz xz xy in eV/Å^3.
    s = fr[0].stress
    k = -0.1 / 160.21766
    assert [round(v / k, 6) for v in s] == [1.0, 2.0, 3.0, 5.0, 6.0, 4.0]
    res = {r.step: r for r in a.results.collect()}
    assert res[1].origin == "dft" and res[2].origin == "ml"
    t = outcar.run_timings(a.lines).collect()
    assert t[0].cpu_s == 10.0 and t[0].wall_s == 12.5 and len(t) == 3


def test_null_text_becomes_a_reject_not_a_failure(spark):
    rf = run_files(spark, [("r1", "stdout", None), ("r1", "outcar", "")])
    lines, rejects = src.ingest_run_archive(rf)
    assert lines.count() == 0
    assert [(r.kind, r.reason, r.line_no) for r in rejects.collect()] == [("stdout", "unreadable", 0)]


def test_latest_copy_wins(spark):
    rf = run_files(spark, [("r1", "incar", "ENCUT = 400\n", 0, 10), ("r1", "incar", "ENCUT = 500\n", 5, 3),
                           ("r1", "incar", "ENCUT = 600\n", 5, 4)])
    cat = src.run_file_catalog(rf).collect()[0]
    assert (cat.n_copies, cat.current_file_id, cat.n_lines) == (3, 4, 1)
    assert Archive(rf).inputs.filter(F.col("key") == "encut").collect()[0].value == "600"


def test_scan_runs_reads_run_directories(spark, tmp_path):
    run = tmp_path / "calc_1"
    (run / "backup").mkdir(parents=True)
    out = stdout_text([(F1, "-10.0", "-11.0", 3)], n_atoms=2)
    (run / "vasp.out").write_text(out)
    (run / "INCAR").write_text("ENCUT = 400\n")
    (run / "backup" / "INCAR").write_text("ENCUT = 300\n")
    (run / "notes.txt").write_text("not a run file\n")
    rf = src.scan_runs(spark, str(tmp_path))
    rows = sorted((r.kind, r.run_id.endswith("calc_1")) for r in rf.collect())
    assert rows == [("incar", True), ("incar", True), ("stdout", True)]
    e = stdout.stdout_energies(Archive(rf).lines).collect()
    assert [(r.step, r.free_energy) for r in e] == [(1, -10.0)]


def test_scf_warm_start(spark):
    steps = spark.createDataFrame([("r1", 1, 20, 3), ("r1", 2, 6, 3), ("r1", 3, 4, 3), ("r2", 1, 0, 1)],
                                  "run_id string, step int, n_scf int, n_steps int")
    from simlake.operators import quality
    rows = {r.run_id: r for r in quality.scf_warm_start(steps).collect()}
    assert (rows["r1"].first_scf, rows["r1"].later_mean_scf, rows["r1"].saving_share) == (20, 5.0, 0.75)
    assert rows["r2"].later_mean_scf is None and rows["r2"].saving_share is None


def test_convergence_is_unknown_without_ediff_or_changes(spark):
    from simlake.operators import quality
    scf = spark.createDataFrame(
        [("r1", 1, 1, -1e-5, -1e-5), ("r1", 1, 2, -1e-3, None), ("r1", 2, 3, -1e-6, -1e-6), ("r2", 1, 4, 1e-9, 1e-9)],
        "run_id string, step int, line_no int, d_energy double, d_eps double")
    props = spark.createDataFrame([("r1", 1e-4), ("r2", None)], "run_id string, ediff double")
    rows = {(r.run_id, r.step): r.converged for r in quality.scf_converged(scf, props).collect()}
    assert rows == {("r1", 1): None, ("r1", 2): True, ("r2", 1): None}


def test_quality_trend_counts_runs_by_day_of_last_change(spark):
    from simlake.operators import quality
    rf = run_files(spark, [("r1", "stdout", "x\n", 0), ("r1", "outcar", "x\n", 60 * 24), ("r2", "stdout", "x\n", 0),
                           ("r3", "stdout", "x\n", 60 * 24 + 5)])
    grades = spark.createDataFrame([("r1", "all_pass"), ("r2", "incompatible"), ("r3", "partial_pass")],
                                   "run_id string, grade string")
    rows = {str(r.day): r for r in quality.run_quality_trend(rf, grades).collect()}
    assert (rows["2026-01-05"].n_incompatible, rows["2026-01-05"].n_runs) == (1, 1)
    assert (rows["2026-01-06"].n_all_pass, rows["2026-01-06"].n_partial_pass, rows["2026-01-06"].all_pass_share) == (1, 1, 0.5)


def test_only_one_carriage_return_is_dropped_and_tabs_are_trimmed(spark):
    a = Archive(run_files(spark, [("r1", "incar", "ENCUT\t=\t400\t\r\r\nNSW = 2\r\n")]))
    assert [r.line for r in a.lines.orderBy("line_no").collect()] == ["ENCUT\t=\t400\t\r", "NSW = 2"]
    assert {r.key: r.value for r in inputs.read_run_inputs(a.lines).collect()} == {"encut": "400", "nsw": "2"}


def test_outcar_frame_with_an_unreadable_atom_is_incomplete(spark):
    good = outcar_text([outcar_block(1, POS, F1, -10.0, -11.0)])
    cut = good.replace("0.100000", "********")
    rows = outcar.outcar_frames(Archive(run_files(spark, [("r1", "outcar", good), ("r2", "outcar", cut)])).lines).collect()
    assert {r.run_id: r.complete for r in rows} == {"r1": True, "r2": False}


def test_violation_shows_the_lower_value_that_differs(spark):
    layers = spark.createDataFrame(
        [("r1", "ibrion", "2", "incar", 1, 0), ("r1", "ibrion", "-1", "overrides", 4, 0), ("r1", "ibrion", "-1", "mandatory", 5, 0)],
        "run_id string, key string, value string, layer string, rank int, sub int")
    assert [(r.rule, r.found, r.effective_value) for r in quality.validate_params(layers).collect()] == [("mandatory", "2", "-1")]


def test_captures_with_fewer_than_two_snapshots_have_no_usage(spark):
    text = "top - 12:00:00\n  PID USER %CPU COMMAND\n"
    captures = spark.createDataFrame([(1, "h", T0, 0.1, text), (2, "h", T0, 0.1, "")], "capture_id long, host string, started_at timestamp, interval_s double, text string")
    samples, _ = telemetry.cpu_readings(captures)
    assert telemetry.cpu_usage(captures, samples).count() == 0

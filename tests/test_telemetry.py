"""CPU captures and platform test reports, written by hand for the tests."""

import datetime as dt

from simlake.operators import telemetry as TM

SNAP = """top - 10:00:0{k} up 1 day,  1 user,  load average: 1.00, 1.00, 1.00
  PID USER      PR  NI    VIRT    RES    SHR S  %CPU  %MEM     TIME+ COMMAND
 1001 user      20   0  100000  10000   1000 R  {a}   1.0   0:01.00 vasp_std
 1002 user      20   0  100000  10000   1000 R  {b}   1.0   0:01.00 vasp_std
 1003 user      20   0  100000  10000   1000 R   5.0   1.0   0:01.00 python
"""


def captures(spark):
    text = "preamble line vasp_std ignored\n" + SNAP.format(k=0, a="100.0", b="50.0") \
        + SNAP.format(k=1, a="120.0", b="abc") + SNAP.format(k=2, a="1.0", b="1.0")[:120]
    return spark.createDataFrame([(1, "h", dt.datetime(2026, 1, 5), 0.1, text)],
                                 "capture_id bigint, host string, started_at timestamp, interval_s double, text string")


def test_cpu_samples_drop_last_snapshot_and_reject_bad_lines(spark):
    good, bad = TM.cpu_readings(captures(spark))
    rows = sorted((r.snapshot, r.pid, r.cpu, round(r.t, 9)) for r in good.collect())
    assert rows == [(0, 1001, 100.0, 0.0), (0, 1002, 50.0, 0.0), (1, 1001, 120.0, 0.1)]
    assert [r.reason for r in bad.collect()] == ["unparsable"]
    good2, _ = TM.cpu_readings(captures(spark), discard_pids=[1001])
    assert sorted(r.pid for r in good2.collect()) == [1002]


def test_cpu_usage_covers_every_kept_snapshot_and_name(spark):
    c = captures(spark)
    names = ["vasp_std", "vasp_gam"]
    usage = TM.cpu_usage(c, TM.cpu_readings(c, names)[0], names)
    rows = {(r.snapshot, r.name): r for r in usage.collect()}
    assert set(rows) == {(0, "vasp_std"), (1, "vasp_std"), (0, "vasp_gam"), (1, "vasp_gam")}
    assert rows[(0, "vasp_std")].mean_cpu == 75.0 and rows[(0, "vasp_std")].std_cpu == 25.0
    assert rows[(1, "vasp_gam")].n == 0 and rows[(1, "vasp_gam")].mean_cpu is None


def test_time_slices_are_open_and_restart_at_first_sample(spark):
    c = captures(spark)
    samples = TM.cpu_readings(c)[0]
    windows = spark.createDataFrame([(1, 1, "all", -1.0, 1.0), (2, 1, "open", 0.0, 0.1), (3, 1, "late", 0.05, 1.0)],
                                    "window_id bigint, capture_id bigint, label string, lo_s double, hi_s double")
    sl = TM.slice_time_ranges(samples, windows)
    got = sorted((r.window_id, r.snapshot, r.pid, round(r.t_rel, 9)) for r in sl.collect())
    assert got == [(1, 0, 1001, 0.0), (1, 0, 1002, 0.0), (1, 1, 1001, 0.1), (3, 1, 1001, 0.0)]
    rep = {r.window_id: r for r in TM.window_cpu_report(sl, windows).collect()}
    assert rep[1].n == 3 and rep[1].n_snapshots == 2 and rep[1].max_cpu == 120.0 and 2 not in rep


def test_status_reports(spark):
    text = ("# comment, with comma\nvasp 6.3.0, all pass\nvasp-tpc 6.1.2 ,partial_pass\r\n"
            "vasp 6.4.0, all_pass\nno comma here\nvasp 5.4.4, All_pass\nvasp 6.2, a, b\n6.3 again, incompatible")
    reps = spark.createDataFrame(
        [(1, "linux", dt.datetime(2026, 1, 5), text), (2, "mac", dt.datetime(2026, 1, 6), "6.3, minimal_support")],
        "report_id bigint, platform string, uploaded_at timestamp, text string")
    good, bad = TM.parse_status_reports(reps)
    rows = sorted((r.report_id, r.line_no, r.version, r.third_party, r.state) for r in good.collect())
    assert rows == [(1, 2, "6.3", False, "all_pass"), (1, 3, "6.1", True, "partial_pass"),
                    (1, 8, "6.3", False, "incompatible"), (2, 1, "6.3", False, "minimal_support")]
    assert sorted(r.reason for r in bad.collect()) == ["field_count", "unknown_state", "unknown_version"]
    m = {(r.version, r.third_party, r.platform): r.state for r in TM.status_matrix(reps, good).collect()}
    assert m[("6.3", False, "linux")] == "incompatible" and m[("6.3", False, "mac")] == "minimal_support"
    assert m[("6.1", True, "mac")] == "not_available"
    assert not any(k[0] == "5.4" for k in m)

"""CPU captures of the process monitor and platform test reports.

A capture is one text of many ``top`` snapshots; a report is one text of
``<build>, <state>`` lines. Each text is one row, so splitting it into numbered lines
and numbering its snapshots stays inside the task that holds the row; the only shuffles
are the groupings by capture, window or matrix cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simlake.functions import text as T
from simlake.functions.grid import pair_with

DEFAULT_NAMES = ["vasp_std"]
# Seconds of a capture that meet the same windows.
SLOT_S = 1.0

# Program versions recognised in build names, in the order they are tried.
VERSIONS = ["5.4", "6.1", "6.2", "6.3"]
# Test states a report may give, best last.
STATES = ["incompatible", "minimal_support", "partial_pass", "all_pass"]
NOT_AVAILABLE = "not_available"


def _strip(c: F.Column) -> F.Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def capture_snapshots(captures: DataFrame) -> DataFrame:
    """Every capture with its snapshots as one array, built inside the capture's own row:
    the place of the 'top' line that opens a snapshot, and the snapshot's lines."""
    lines = captures.select("capture_id", "interval_s", F.split("text", "\n").alias("lines"))
    tops = F.filter(F.transform("lines", lambda line, i: F.when(line.startswith("top"), i)), lambda i: i.isNotNull())
    lines = lines.withColumn("tops", tops).withColumn("ends", F.concat(F.slice("tops", 2, F.size("tops")), F.array(F.size("lines"))))
    return lines.select("capture_id", "interval_s", F.zip_with("tops", "ends", lambda top, end: F.struct(
        top.alias("top"), F.slice("lines", top + 1, end - top).alias("lines"))).alias("snapshots")).where("size(snapshots) > 0")


def capture_lines(captures: DataFrame) -> DataFrame:
    """Lines of every complete snapshot (the last one is cut off), with their place."""
    s = capture_snapshots(captures)
    s = s.select("capture_id", "interval_s", F.posexplode(F.slice("snapshots", 1, F.size("snapshots") - 1)).alias("snapshot", "s"))
    return s.select("capture_id", "interval_s", "snapshot", F.col("s.top").alias("top"), F.posexplode("s.lines").alias("_i", "line")).select(
        "capture_id", "interval_s", "snapshot", (F.col("top") + F.col("_i")).alias("_pos"), "line")


def cpu_readings(captures: DataFrame, names: list[str] | None = None,
                 discard_pids: list[int] | None = None) -> tuple[DataFrame, DataFrame]:
    """Per-process CPU readings of the chosen programs and the lines that failed to parse.

    A line is kept when it contains one of ``names``; pid is its first field, name its
    last and cpu its fourth from last. The last snapshot of each capture is incomplete
    and dropped.
    """
    names = names or DEFAULT_NAMES
    l = capture_lines(captures)
    match = F.lit(False)
    for n in names:
        match = match | F.col("line").contains(n)
    l = l.filter(match)
    f = F.split(_strip(F.col("line")), r"\s+")
    l = l.select("capture_id", "snapshot", "interval_s", "_pos", "line",
                 T.to_int(f[0]).alias("pid"), F.element_at(f, -1).alias("name"),
                 T.to_double(F.try_element_at(f, F.lit(-4))).alias("cpu"))
    ok = F.col("pid").isNotNull() & F.col("cpu").isNotNull()
    rejects = l.filter(~ok).select("capture_id", (F.col("_pos") + 1).cast("int").alias("line_no"), "line",
                                   F.lit("unparsable").alias("reason"))
    good = l.filter(ok)
    if discard_pids:
        good = good.filter(~F.col("pid").isin(*discard_pids))
    good = good.select("capture_id", "snapshot", (F.col("snapshot") * F.col("interval_s")).alias("t"),
                       "pid", "name", "cpu")
    return good, rejects


def cpu_usage(captures: DataFrame, samples: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Mean and population deviation of CPU per (capture, snapshot, name), for every
    kept snapshot and every name, NULL where no process of that exact name was seen."""
    names = names or DEFAULT_NAMES
    snaps = (capture_snapshots(captures).select("capture_id", F.size("snapshots").alias("n_snapshots"))
             .filter("n_snapshots >= 2")  # the last snapshot is never complete
             .select("capture_id", F.explode(F.sequence(F.lit(0), F.col("n_snapshots") - 2)).alias("snapshot")))
    name_df = captures.sparkSession.createDataFrame([(n,) for n in names], "name string")
    grid = pair_with(snaps, name_df, ["capture_id", "snapshot"])
    agg = samples.groupBy("capture_id", "snapshot", "name").agg(
        F.count(F.lit(1)).alias("n"), F.avg("cpu").alias("mean_cpu"), F.stddev_pop("cpu").alias("std_cpu"))
    out = grid.join(agg, ["capture_id", "snapshot", "name"], "left")
    return out.select("capture_id", "snapshot", "name", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                      "mean_cpu", "std_cpu")


def slice_time_ranges(samples: DataFrame, windows: DataFrame) -> DataFrame:
    """Samples strictly inside each labelled window, with time restarted at the window's
    first sample.

    Samples and windows meet by capture and slot of ``SLOT_S`` seconds, so a sample is
    compared only with the windows around it, not with all of its capture. ``samples`` are
    read twice; the first time only for each capture's span, which bounds long windows.
    """
    def slot(t: F.Column) -> F.Column:
        return F.floor(t / SLOT_S)

    spans = samples.groupBy("capture_id").agg(F.min("t").alias("first"), F.max("t").alias("last"))
    low, high = F.greatest("lo_s", "first"), F.least("hi_s", "last")
    slots = (windows.select("window_id", "capture_id", "lo_s", "hi_s").join(spans, "capture_id").where((low <= high) & (F.col("lo_s") < F.col("hi_s")))
             .select("window_id", "capture_id", "lo_s", "hi_s", F.explode(F.sequence(slot(low), slot(high))).alias("slot")))
    inside = (samples.withColumn("slot", slot(F.col("t"))).join(slots, ["capture_id", "slot"])
              .where((F.col("t") > F.col("lo_s")) & (F.col("t") < F.col("hi_s"))))
    first = F.min("t").over(Window.partitionBy("window_id"))
    return inside.select("window_id", "capture_id", "snapshot", "pid", "name", "cpu", (F.col("t") - first).alias("t_rel"))


def window_cpu_report(sliced: DataFrame, windows: DataFrame) -> DataFrame:
    """Per window and program: samples, distinct snapshots, mean, deviation and peak CPU."""
    g = sliced.groupBy("window_id", "name").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("snapshot").alias("n_snapshots"),
        F.avg("cpu").alias("mean_cpu"), F.stddev_pop("cpu").alias("std_cpu"), F.max("cpu").alias("max_cpu"))
    return g.join(windows.select("window_id", "label"), "window_id").select(
        "window_id", "name", "label", "n", "n_snapshots", "mean_cpu", "std_cpu", "max_cpu")


def parse_status_reports(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(report_id, line_no, platform, version, third_party, state) rows of every report
    line, and the rejects of lines with extra fields, unknown versions or states."""
    l = reports.select("report_id", "platform", F.posexplode(F.split("text", "\n")).alias("_pos", "line"))
    l = l.withColumn("line_no", (F.col("_pos") + 1).cast("int"))
    l = l.filter(~F.col("line").startswith("#") & F.col("line").contains(","))
    parts = F.split("line", ",")
    build = _strip(parts[0])
    state = F.regexp_replace(_strip(F.element_at(parts, 2)), " ", "_")
    version = F.coalesce(*[F.when(build.contains(v), F.lit(v)) for v in VERSIONS])
    l = l.select("report_id", "line_no", "platform", "line", F.size(parts).alias("_n"),
                 version.alias("version"), build.contains("-tpc").alias("third_party"), state.alias("state"))
    reason = (F.when(F.col("_n") != 2, "field_count")
              .when(F.col("version").isNull(), "unknown_version")
              .when(~F.col("state").isin(*STATES), "unknown_state"))
    l = l.withColumn("reason", reason)
    good = l.filter(F.col("reason").isNull()).select("report_id", "line_no", "platform", "version",
                                                     "third_party", "state")
    bad = l.filter(F.col("reason").isNotNull()).select("report_id", "line_no", "line", "reason")
    return good, bad


def status_matrix(reports: DataFrame, parsed: DataFrame) -> DataFrame:
    """Latest state of every (version, build flavour, platform); gaps are 'not_available'
    and flavours with no state on any platform are left out."""
    p = parsed.join(reports.select("report_id", "uploaded_at"), "report_id")
    latest = p.groupBy("version", "third_party", "platform").agg(
        F.max_by("state", F.struct("uploaded_at", "report_id", "line_no")).alias("state"))
    spark = reports.sparkSession
    flavours = spark.createDataFrame([(v, tp) for v in VERSIONS for tp in (False, True)],
                                     "version string, third_party boolean")
    platforms = reports.select("platform").distinct()
    grid = pair_with(platforms, flavours, ["platform"])
    m = grid.join(latest, ["version", "third_party", "platform"], "left")
    m = m.withColumn("state", F.coalesce("state", F.lit(NOT_AVAILABLE)))
    seen = (m.groupBy("version", "third_party")
            .agg(F.max(F.col("state") != NOT_AVAILABLE).alias("_any")).filter("_any").drop("_any"))
    return m.join(seen, ["version", "third_party"], "left_semi").select("version", "third_party", "platform", "state")


# SQL (DuckDB dialect, input tables as views) stating the same results
# independently of the DataFrame code, for tests.
STATUS_LINES_SQL_CTE = r"""
WITH l AS (
  SELECT report_id, platform, uploaded_at,
         unnest(string_split(text, chr(10))) AS line,
         unnest(range(1, len(string_split(text, chr(10))) + 1)) AS line_no
  FROM status_reports
), p AS (
  SELECT report_id, platform, uploaded_at, line_no::INTEGER AS line_no, string_split(line, ',') AS parts
  FROM l WHERE NOT starts_with(line, '#') AND contains(line, ',')
), f AS (
  SELECT report_id, platform, uploaded_at, line_no, len(parts) AS n_fields,
         regexp_replace(parts[1], '^\s+|\s+$', '', 'g') AS build,
         replace(regexp_replace(parts[2], '^\s+|\s+$', '', 'g'), ' ', '_') AS state
  FROM p
), parsed AS (
  SELECT report_id, line_no, platform, uploaded_at,
         CASE WHEN contains(build, '5.4') THEN '5.4' WHEN contains(build, '6.1') THEN '6.1'
              WHEN contains(build, '6.2') THEN '6.2' WHEN contains(build, '6.3') THEN '6.3' END AS version,
         contains(build, '-tpc') AS third_party, state, n_fields
  FROM f
), good AS (
  SELECT * FROM parsed
  WHERE n_fields = 2 AND version IS NOT NULL
    AND state IN ('incompatible', 'minimal_support', 'partial_pass', 'all_pass')
)
"""

PARSE_STATUS_REPORTS_SQL = STATUS_LINES_SQL_CTE + """
SELECT report_id, line_no, platform, version, third_party, state FROM good"""

STATUS_MATRIX_SQL = STATUS_LINES_SQL_CTE + """
, latest AS (
  SELECT version, third_party, platform, state FROM (
    SELECT *, row_number() OVER (PARTITION BY version, third_party, platform
                                 ORDER BY uploaded_at DESC, report_id DESC, line_no DESC) AS rn FROM good)
  WHERE rn = 1
), grid AS (
  SELECT v.version, t.third_party, p.platform
  FROM (VALUES ('5.4'), ('6.1'), ('6.2'), ('6.3')) v(version)
  CROSS JOIN (VALUES (false), (true)) t(third_party)
  CROSS JOIN (SELECT DISTINCT platform FROM status_reports) p
), m AS (
  SELECT g.version, g.third_party, g.platform, coalesce(l.state, 'not_available') AS state
  FROM grid g LEFT JOIN latest l USING (version, third_party, platform)
)
SELECT * FROM m WHERE (version, third_party) IN (
  SELECT version, third_party FROM m GROUP BY version, third_party HAVING bool_or(state <> 'not_available'))"""

CPU_SAMPLES_SQL_CTE = r"""
WITH l AS (
  SELECT capture_id, interval_s, unnest(string_split(text, chr(10))) AS line,
         unnest(range(0, len(string_split(text, chr(10))))) AS pos
  FROM top_captures
), s AS (
  SELECT *, (sum(CASE WHEN starts_with(line, 'top') THEN 1 ELSE 0 END)
             OVER (PARTITION BY capture_id ORDER BY pos ROWS UNBOUNDED PRECEDING) - 1)::INTEGER AS snapshot,
         count(*) FILTER (WHERE starts_with(line, 'top')) OVER (PARTITION BY capture_id) AS n_snapshots
  FROM l
), f AS (
  SELECT capture_id, snapshot, interval_s, n_snapshots,
         string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS fields
  FROM s WHERE snapshot >= 0 AND snapshot < n_snapshots - 1 AND contains(line, 'vasp_std')
), samples AS (
  SELECT capture_id, snapshot, snapshot * interval_s AS t, TRY_CAST(fields[1] AS INTEGER) AS pid,
         fields[-1] AS name, TRY_CAST(replace(replace(fields[-4], 'D', 'E'), 'd', 'E') AS DOUBLE) AS cpu
  FROM f
), good AS (SELECT * FROM samples WHERE pid IS NOT NULL AND cpu IS NOT NULL)
, sliced AS (
  SELECT w.window_id, g.capture_id, g.snapshot, g.pid, g.name, g.cpu,
         g.t - min(g.t) OVER (PARTITION BY w.window_id) AS t_rel
  FROM good g JOIN capture_windows w ON g.capture_id = w.capture_id AND g.t > w.lo_s AND g.t < w.hi_s
)
"""

CPU_SAMPLES_SQL = CPU_SAMPLES_SQL_CTE + "SELECT * FROM good"

CPU_USAGE_SQL = CPU_SAMPLES_SQL_CTE + """
, snaps AS (
  SELECT DISTINCT capture_id, unnest(range(0, n_snapshots - 1))::INTEGER AS snapshot FROM s
)
SELECT p.capture_id, p.snapshot, 'vasp_std' AS name, count(g.cpu) AS n, avg(g.cpu) AS mean_cpu,
       stddev_pop(g.cpu) AS std_cpu
FROM snaps p LEFT JOIN good g ON g.capture_id = p.capture_id AND g.snapshot = p.snapshot AND g.name = 'vasp_std'
GROUP BY p.capture_id, p.snapshot"""

SLICE_TIME_RANGES_SQL = CPU_SAMPLES_SQL_CTE + "SELECT * FROM sliced"

WINDOW_CPU_REPORT_SQL = CPU_SAMPLES_SQL_CTE + """
SELECT s.window_id, s.name, w.label, count(*) AS n, count(DISTINCT s.snapshot) AS n_snapshots,
       avg(s.cpu) AS mean_cpu, stddev_pop(s.cpu) AS std_cpu, max(s.cpu) AS max_cpu
FROM sliced s JOIN capture_windows w USING (window_id)
GROUP BY s.window_id, s.name, w.label"""

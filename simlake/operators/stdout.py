"""Jobs over the stdout log of each run: energies, force blocks, SCF cycles, sessions.

The log is appended by every process session, so step numbers restart at each
program banner. All windows are partitioned by ``run_id`` (the partitioning the
lines already have) and ordered by line number; unneeded lines are dropped before
any window so the sorts only see lines that matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simlake.functions import text as T
from simlake.sources.archive import CURRENT_LINES_SQL_CTE, complete_lines

def _run():
    return Window.partitionBy("run_id").orderBy("line_no")


def _upto():
    return _run().rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _after():
    """Rows after the current one, as a running frame over descending line numbers, so
    Spark updates the aggregate row by row instead of rescanning the rest of the run."""
    return (Window.partitionBy("run_id").orderBy(F.col("line_no").desc())
            .rowsBetween(Window.unboundedPreceding, -1))


def _session(banner: F.Column) -> F.Column:
    """Session number of a line: banners up to and including it, at least 1."""
    return F.greatest(F.lit(1), F.sum(banner.cast("int")).over(_upto())).cast("int")


def stdout_lines(lines: DataFrame) -> DataFrame:
    return complete_lines(lines, "stdout").select("run_id", "line_no", "line")


def stdout_energies(lines: DataFrame) -> DataFrame:
    """Free energy (F=) and zero-smearing energy (E0=) of every step printed in stdout."""
    s = stdout_lines(lines)
    trimmed = F.trim("line")
    s = (s.withColumn("_banner", T.is_banner("line"))
         .withColumn("_energy", trimmed.rlike(T.ENERGY_LINE))
         .filter(F.col("_banner") | F.col("_energy")))
    s = s.withColumn("session", _session(F.col("_banner"))).filter(F.col("_energy"))
    s = s.select("run_id", "session", "line_no",
                 T.extract_int(trimmed, T.ENERGY_LINE, 1).alias("step"),
                 T.extract_double(trimmed, T.ENERGY_LINE, 2).alias("free_energy"),
                 T.extract_double(trimmed, T.ENERGY_LINE, 3).alias("energy"))
    prev = F.lag("free_energy").over(Window.partitionBy("run_id", "session").orderBy("line_no"))
    return s.withColumn("d_free", F.col("free_energy") - prev)


def stdout_forces(lines: DataFrame) -> DataFrame:
    """Every row of every stdout FORCES block, tied to the step of the next energy line.

    A block is the run of three-number lines right after a 'FORCES:' line. Echoed
    positions are also three numbers but follow a different line, so they never
    qualify.
    """
    s = stdout_lines(lines)
    trimmed = F.trim("line")
    cls = (F.when(trimmed == "FORCES:", "F")
           .when(trimmed.rlike(T.THREE_NUMBERS), "V")
           .when(trimmed.rlike(T.ENERGY_LINE), "E")
           .when(T.is_banner("line"), "B")
           .when(F.col("line").contains("POSCAR found :"), "P")
           .otherwise("O"))
    s = s.withColumn("cls", cls)
    s = s.withColumn("_step", F.when(F.col("cls") == "E", T.extract_int(trimmed, T.ENERGY_LINE, 1)))
    s = s.withColumn("_ions", F.when(F.col("cls") == "P",
                                     T.extract_int("line", r"types and\s+(\d+)\s+ions", 1)))
    last_other = F.max(F.when(F.col("cls") != "V", F.col("line_no"))).over(_upto())
    last_marker = F.max(F.when(F.col("cls") == "F", F.col("line_no"))).over(_upto())
    s = s.select("*", _session(F.col("cls") == "B").alias("session"),
                 last_other.alias("_last_other"), last_marker.alias("_marker"))
    # Keep block rows and the few lines that matter to them before looking ahead, so the
    # second ordering only sees forces, energy lines, banners and ion counts.
    in_block = (F.col("cls") == "V") & (F.col("_last_other") == F.col("_marker"))
    r = s.filter(in_block | F.col("cls").isin("E", "B", "P"))
    next_mark = F.last(F.when(F.col("cls").isin("E", "B"), F.struct("cls", "_step")), ignorenulls=True).over(_after())
    r = r.select("*", next_mark.alias("_next"),
                 F.max("_ions").over(Window.partitionBy("run_id", "session")).alias("n_atoms"))
    v = r.filter(F.col("cls") == "V")
    # Block rows are contiguous after their marker, so the block's length is their count.
    v = v.withColumn("_size", F.count(F.lit(1)).over(Window.partitionBy("run_id", "_marker")))
    nums = T.numbers("line")
    return v.select(
        "run_id", "session",
        F.col("_marker").cast("int").alias("block_line"),
        F.when(F.col("_next.cls") == "E", F.col("_next._step")).alias("step"),
        (F.col("line_no") - F.col("_marker") - 1).cast("int").alias("atom_idx"),
        nums[0].alias("fx"), nums[1].alias("fy"), nums[2].alias("fz"),
        F.col("n_atoms").cast("int").alias("n_atoms"),
        F.coalesce(F.col("_size") == F.col("n_atoms"), F.lit(False)).alias("complete"))


def stdout_frames(lines: DataFrame) -> DataFrame:
    """One candidate frame per (run_id, session, step) from stdout: the energy line and
    the last force block tied to it. ``complete`` needs a complete block."""
    e = (stdout_energies(lines)
         .groupBy("run_id", "session", "step")
         .agg(F.max_by(F.struct("free_energy", "energy", "line_no"), "line_no").alias("e"))
         .select("run_id", "session", "step", "e.*"))
    f = stdout_forces(lines).filter(F.col("step").isNotNull())
    blocks = (f.groupBy("run_id", "session", "step", "block_line")
              .agg(F.sort_array(F.collect_list(F.struct("atom_idx", F.array("fx", "fy", "fz").alias("v"))))
                   .alias("rows"),
                   F.first("complete").alias("complete")))
    last_block = (blocks.groupBy("run_id", "session", "step")
                  .agg(F.max_by(F.struct("rows", "complete"), "block_line").alias("b"))
                  .select("run_id", "session", "step",
                          F.transform("b.rows", lambda r: r["v"]).alias("forces"),
                          F.col("b.complete").alias("forces_complete")))
    return (e.join(last_block, ["run_id", "session", "step"], "left")
            .withColumn("complete", F.coalesce(F.col("forces_complete"), F.lit(False))
                        & F.col("free_energy").isNotNull())
            .drop("forces_complete"))


def stdout_scf_iterations(lines: DataFrame) -> DataFrame:
    """Rows of scf_iterations from stdout 'DAV:' lines."""
    pat = rf"^DAV:\s*(\d+)\s+({T.NUM})\s+({T.NUM})\s+({T.NUM})"
    s = stdout_lines(lines).filter(F.col("line").startswith("DAV:"))
    return s.select("run_id", F.lit("stdout").alias("source"), "line_no",
                    F.lit(None).cast("int").alias("step"),
                    T.extract_int("line", pat, 1).alias("iteration"),
                    T.extract_double("line", pat, 2).alias("energy"),
                    T.extract_double("line", pat, 3).alias("d_energy"),
                    T.extract_double("line", pat, 4).alias("d_eps")).filter(F.col("iteration").isNotNull())


def segment_scf_cycles(lines: DataFrame) -> DataFrame:
    """Split each run's 'DAV:' iterations into cycles: a new one whenever n <= previous n."""
    s = (stdout_lines(lines).filter(F.col("line").startswith("DAV:"))
         .select("run_id", "line_no", T.extract_int("line", r"^DAV:\s*(\d+)", 1).alias("n"))
         .filter(F.col("n").isNotNull()))
    prev = F.lag("n").over(_run())
    s = s.withColumn("_new", (prev.isNull() | (F.col("n") <= prev)).cast("int"))
    s = s.withColumn("cycle", F.sum("_new").over(_upto()).cast("int"))
    return (s.groupBy("run_id", "cycle")
            .agg(F.min("line_no").cast("int").alias("first_line"),
                 F.count(F.lit(1)).cast("int").alias("n_scf"),
                 F.max_by("n", "line_no").alias("last_n")))


def cumulative_scf(cycles: DataFrame) -> DataFrame:
    """Running SCF cost by electronic call, with a (0, 0) row per run."""
    w = Window.partitionBy("run_id").orderBy("cycle").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    calls = cycles.select("run_id", F.col("cycle").alias("call"),
                          F.sum("n_scf").over(w).cast("long").alias("cum_scf"))
    zero = cycles.select("run_id").distinct().select("run_id", F.lit(0).alias("call"), F.lit(0).cast("long").alias("cum_scf"))
    return calls.unionByName(zero)


def sessionize_log(lines: DataFrame) -> DataFrame:
    """Split each appended stdout log into sessions and classify how each ended.

    Uses every line including an unterminated last fragment, since the exit message
    is written without a newline.
    """
    s = lines.filter(F.col("kind") == "stdout").select("run_id", "line_no", "line", "n_lines")
    trimmed = F.trim("line")
    s = (s.withColumn("_banner", T.is_banner("line"))
         .withColumn("_energy", trimmed.rlike(T.ENERGY_LINE))
         .withColumn("_code", T.extract_int("line", T.EXIT_LINE, 1))
         .filter(F.col("_banner") | F.col("_energy") | F.col("_code").isNotNull() | (F.col("line_no") == 1)))
    s = s.withColumn("session", _session(F.col("_banner")))
    g = (s.groupBy("run_id", "session")
         .agg(F.min("line_no").alias("first_line"),
              F.max("n_lines").alias("_n_lines"),
              F.count_if("_energy").cast("int").alias("n_steps"),
              F.max_by("_code", F.when(F.col("_code").isNotNull(), F.col("line_no"))).alias("exit_code")))
    nxt = F.lead("first_line").over(Window.partitionBy("run_id").orderBy("session"))
    return g.select(
        "run_id", "session", F.col("first_line").cast("int").alias("first_line"),
        F.coalesce(nxt - 1, F.col("_n_lines")).cast("int").alias("last_line"),
        "n_steps", "exit_code",
        F.when(F.col("exit_code") == 0, "clean").when(F.col("exit_code").isNotNull(), "failed")
        .otherwise("unknown").alias("outcome"))


def drop_shutdown_steps(lines: DataFrame) -> DataFrame:
    """Per-step stdout energies with their SCF counts, minus the dummy step a clean stop adds.

    A step's SCF count is the number of 'DAV:' lines since the previous energy line
    of its session. The dummy step is dropped only when it is the session's last
    step, has one iteration, and the session logged 'hard stop encountered'.
    """
    s = stdout_lines(lines)
    trimmed = F.trim("line")
    s = (s.withColumn("_banner", T.is_banner("line"))
         .withColumn("_energy", trimmed.rlike(T.ENERGY_LINE))
         .withColumn("_dav", F.col("line").startswith("DAV:"))
         .withColumn("_stop", F.col("line").contains("hard stop encountered"))
         .filter(F.col("_banner") | F.col("_energy") | F.col("_dav") | F.col("_stop")))
    s = s.withColumn("session", _session(F.col("_banner")))
    ws = Window.partitionBy("run_id", "session").orderBy("line_no")
    # Energy lines seen before this line in the session: a DAV line belongs to the next energy line.
    s = s.withColumn("_k", F.coalesce(F.sum(F.col("_energy").cast("int")).over(
        ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    s = s.withColumn("_stopped", F.max(F.col("_stop").cast("int")).over(Window.partitionBy("run_id", "session")) == 1)
    davs = (s.filter("_dav").groupBy("run_id", "session", "_k")
            .agg(F.count(F.lit(1)).cast("int").alias("n_scf")))
    steps = (s.filter("_energy")
             .select("run_id", "session", "_k", "line_no", "_stopped",
                     T.extract_int(trimmed, T.ENERGY_LINE, 1).alias("step"),
                     T.extract_double(trimmed, T.ENERGY_LINE, 2).alias("free_energy"),
                     T.extract_double(trimmed, T.ENERGY_LINE, 3).alias("energy")))
    steps = steps.join(davs, ["run_id", "session", "_k"], "left")
    steps = steps.withColumn("n_scf", F.coalesce("n_scf", F.lit(0)))
    steps = steps.withColumn("_last", F.max("line_no").over(Window.partitionBy("run_id", "session")) == F.col("line_no"))
    steps = steps.filter(~(F.col("_last") & (F.col("n_scf") == 1) & F.col("_stopped")))
    return steps.select("run_id", "session", "step", "free_energy", "energy", "n_scf")


# SQL (DuckDB dialect, input tables as views) stating the same result
# independently of the DataFrame code, for tests.
STDOUT_ENERGIES_SQL = CURRENT_LINES_SQL_CTE + r"""
, s AS (
  SELECT run_id, line_no, trim(line) AS t,
         greatest(1, sum(CASE WHEN starts_with(trim(line), 'vasp.') THEN 1 ELSE 0 END)
                     OVER (PARTITION BY run_id ORDER BY line_no ROWS UNBOUNDED PRECEDING))::INTEGER AS session
  FROM numbered WHERE kind = 'stdout' AND terminated
), e AS (
  SELECT run_id, session, line_no,
         regexp_extract(t, '^([-+]?\d+)\s+F=\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[EeDd][-+]?\d+)?)\s+E0=\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[EeDd][-+]?\d+)?)', ['step', 'f', 'e0']) AS m
  FROM s WHERE regexp_matches(t, '^([-+]?\d+)\s+F=\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[EeDd][-+]?\d+)?)\s+E0=\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[EeDd][-+]?\d+)?)')
), v AS (
  SELECT run_id, session, line_no, TRY_CAST(m.step AS INTEGER) AS step,
         TRY_CAST(replace(replace(m.f, 'D', 'E'), 'd', 'E') AS DOUBLE) AS free_energy,
         TRY_CAST(replace(replace(m.e0, 'D', 'E'), 'd', 'E') AS DOUBLE) AS energy
  FROM e
)
SELECT *, free_energy - lag(free_energy) OVER (PARTITION BY run_id, session ORDER BY line_no) AS d_free FROM v"""

SEGMENT_SCF_CYCLES_SQL = CURRENT_LINES_SQL_CTE + r"""
, d AS (
  SELECT run_id, line_no, TRY_CAST(regexp_extract(line, '^DAV:\s*(\d+)', 1) AS INTEGER) AS n
  FROM numbered WHERE kind = 'stdout' AND terminated AND starts_with(line, 'DAV:')
), f AS (
  SELECT *, CASE WHEN lag(n) OVER w IS NULL OR n <= lag(n) OVER w THEN 1 ELSE 0 END AS new
  FROM d WHERE n IS NOT NULL WINDOW w AS (PARTITION BY run_id ORDER BY line_no)
), c AS (
  SELECT *, sum(new) OVER (PARTITION BY run_id ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS cycle FROM f
), cycles AS (
  SELECT run_id, cycle::INTEGER AS cycle, min(line_no)::INTEGER AS first_line, count(*)::INTEGER AS n_scf,
         arg_max(n, line_no) AS last_n
  FROM c GROUP BY run_id, cycle
)
"""

CUMULATIVE_SCF_SQL = SEGMENT_SCF_CYCLES_SQL + """
SELECT run_id, cycle AS call,
       sum(n_scf) OVER (PARTITION BY run_id ORDER BY cycle ROWS UNBOUNDED PRECEDING)::BIGINT AS cum_scf
FROM cycles
UNION ALL
SELECT DISTINCT run_id, 0, 0::BIGINT FROM cycles"""

SEGMENT_SCF_CYCLES_SQL = SEGMENT_SCF_CYCLES_SQL + "SELECT * FROM cycles"

SESSIONIZE_LOG_SQL = CURRENT_LINES_SQL_CTE + r"""
, s AS (
  SELECT run_id, line_no, line,
         greatest(1, sum(CASE WHEN starts_with(trim(line), 'vasp.') THEN 1 ELSE 0 END)
                     OVER (PARTITION BY run_id ORDER BY line_no ROWS UNBOUNDED PRECEDING))::INTEGER AS session,
         regexp_matches(trim(line), '^([-+]?\d+)\s+F=\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[EeDd][-+]?\d+)?)\s+E0=\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[EeDd][-+]?\d+)?)') AS is_energy,
         TRY_CAST(regexp_extract(line, 'VASP exited with code\s+([-+]?\d+)', 1) AS INTEGER) AS code
  FROM numbered WHERE kind = 'stdout'
), g AS (
  SELECT run_id, session, min(line_no)::INTEGER AS first_line, max(line_no)::INTEGER AS last_line,
         count(*) FILTER (WHERE is_energy)::INTEGER AS n_steps,
         arg_max(code, line_no) FILTER (WHERE code IS NOT NULL) AS exit_code
  FROM s GROUP BY run_id, session
)
SELECT run_id, session, first_line, last_line, n_steps, exit_code,
       CASE WHEN exit_code = 0 THEN 'clean' WHEN exit_code IS NOT NULL THEN 'failed' ELSE 'unknown' END AS outcome
FROM g"""

"""Live stdout logs of running jobs: sessions, ionic steps, SCF cycles and results.

Lines arrive out of order and some twice. Every live job lands them first in a
deduplicated line store (one row per (run_id, line_no)); the per-run tables are then
computed from the store for the runs a micro-batch touched, so any chunking, repeated
delivery or restart gives the same tables.

One run can hold a large share of all lines and restart many times. Session numbers are
therefore assigned without a window over the whole run: each line counts the banners in
its own stretch of the run and adds those of the stretches before. Windows that need line order are
partitioned by (run_id, session), and cycle numbers are carried across sessions through
small per-session tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simlake.functions import text as T
from simlake.functions.vectors import max_abs_component

LINE_KEY = ["run_id", "line_no"]
PROMPT = "POSITIONS: reading from stdin"
EXIT_PREFIX = "VASP exited with code"
DEFAULT_NSW = 2000
DEFAULT_IDLE_TIMEOUT_S = 600


def dedupe_lines(raw: DataFrame) -> DataFrame:
    """One row per (run_id, line_no): the copies' common columns and the first arrival."""
    return raw.groupBy(*LINE_KEY).agg(
        F.first("host").alias("host"), F.first("line").alias("line"),
        F.first("event_time").alias("event_time"), F.min("arrived_at").alias("first_arrival"))


def is_banner(line: F.Column) -> F.Column:
    return T.is_banner(line)


def is_energy(line: F.Column) -> F.Column:
    return F.trim(line).rlike(T.ENERGY_LINE)


def exit_code(line: F.Column) -> F.Column:
    return T.extract_int(line, T.EXIT_LINE, 1)


SESSION_OFFSET = "_session_offset"
STRETCH_BITS = 12  # a stretch of a run spans 4,096 line numbers


def base(lines: DataFrame, *cols: str) -> DataFrame:
    """The given columns of ``lines``, keeping a session number or offset if there is one."""
    extra = [c for c in ("session", SESSION_OFFSET) if c in lines.columns and c not in cols]
    return lines.select(*cols, *extra)


def banner_counts(lines: DataFrame, banner: F.Column | None = None) -> DataFrame:
    """Banner lines of every stretch of a run's line numbers, and how many come before it."""
    stretch = ["run_id", "_stretch"]
    starts = is_banner(F.col("line")) if banner is None else banner
    l = lines.select("run_id", "line_no", F.shiftright("line_no", STRETCH_BITS).alias("_stretch"), starts.alias("_starts"))
    banners = l.filter("_starts").groupBy(*stretch).agg(F.collect_list("line_no").alias("_banners"))
    earlier = Window.partitionBy("run_id").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    return (l.groupBy(*stretch).agg(F.count_if("_starts").alias("_n"))
            .select(*stretch, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
            .join(banners, stretch, "left"))


def with_sessions(lines: DataFrame, banner: F.Column | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Add ``session``: banners up to and including the line, at least 1. ``banner`` tells
    which rows are banners, by default from their ``line``; ``counts`` are their stored
    :func:`banner_counts`, if there are any.

    Banners are counted by stretches of each run's line numbers, so no task has to sort a
    whole run and a line is compared with the few banners of its own stretch, however
    often the run restarted. Lines that start at a later session's banner carry that
    session's number less one in ``_session_offset``.
    """
    if "session" in lines.columns:
        return lines
    counts = banner_counts(lines, banner) if counts is None else counts
    here = F.size(F.filter(F.coalesce(F.col("_banners"), F.array().cast("array<bigint>")),
                           lambda b: b <= F.col("line_no")))
    l = lines.withColumn("_stretch", F.shiftright("line_no", STRETCH_BITS)).join(counts, ["run_id", "_stretch"], "left")
    session = F.greatest(F.lit(1), F.coalesce(F.col("_before"), F.lit(0)) + here)
    if SESSION_OFFSET in lines.columns:
        session = session + F.col(SESSION_OFFSET)
    return l.select(*[c for c in lines.columns if c != SESSION_OFFSET], session.cast("int").alias("session"))


def live_sessions(lines: DataFrame) -> DataFrame:
    """Sessions of every run: line span, start and end times, energy lines and ending."""
    s = with_sessions(lines).withColumn("_code", exit_code(F.col("line")))
    g = s.groupBy("run_id", "session").agg(
        F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"),
        F.min_by("event_time", "line_no").alias("started_at"),
        F.max_by("event_time", "line_no").alias("ended_at"),
        F.count_if(is_energy(F.col("line"))).cast("int").alias("n_steps"),
        F.max_by("_code", F.when(F.col("_code").isNotNull(), F.col("line_no"))).alias("exit_code"))
    outcome = (F.when(F.col("exit_code") == 0, "clean").when(F.col("exit_code").isNotNull(), "failed")
               .otherwise("unknown"))
    return g.select("run_id", "session", "first_line", "last_line", "started_at", "ended_at", "n_steps",
                    "exit_code", outcome.alias("outcome"))


def live_scf_cycles(lines: DataFrame) -> DataFrame:
    """SCF cycles over each run's 'DAV:' lines in line order: a new cycle at the first
    line and whenever n <= the previous n; with the running total of iterations.

    Lines are ordered by stretches of their run, and the last n and the count of the
    stretches before are carried over, so no task has to sort a whole run.
    """
    stretch = ["run_id", "_stretch"]
    d = (lines.filter(F.col("line").startswith("DAV:"))
         .select("run_id", F.shiftright("line_no", STRETCH_BITS).alias("_stretch"), "line_no",
                 T.extract_int("line", r"^DAV:\s*(\d+)", 1).alias("n"))
         .filter(F.col("n").isNotNull()))
    run = Window.partitionBy("run_id")
    order = run.orderBy("_stretch")
    per = d.groupBy(*stretch).agg(F.max_by("n", "line_no").alias("_last_n"), F.count(F.lit(1)).alias("_size"))
    per = per.select(*stretch, F.lag("_last_n").over(order).alias("_carry"), F.sum("_size").over(run).alias("_total"),
                     F.coalesce(F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    here = Window.partitionBy(*stretch).orderBy("line_no")
    d = d.join(per, stretch).select(
        "run_id", "line_no", "n", "_total", F.coalesce(F.lag("n").over(here), F.col("_carry")).alias("_prev"),
        (F.col("_before") + F.row_number().over(here) - 1).alias("_done"))
    starts = d.filter(F.col("_prev").isNull() | (F.col("n") <= F.col("_prev")))
    cycles = run.orderBy("line_no")
    end = F.coalesce(F.lead("_done").over(cycles), F.col("_total"))
    return starts.select("run_id", F.row_number().over(cycles).alias("cycle"), F.col("line_no").alias("first_line"),
                         (end - F.col("_done")).cast("int").alias("n_scf"), end.alias("cum_scf"))


def live_steps(lines: DataFrame) -> DataFrame:
    """Ionic steps of every run: a step closes at the position prompt or the exit line;
    one still open at the end of a session closes by 'timeout'.

    Steps with no SCF line, force block or energy line are not emitted; forces come from
    the step's last 'FORCES:' block of three-number lines.
    """
    s = with_sessions(base(lines, "run_id", "line_no", "line", "event_time"))
    trimmed = F.trim("line")
    closer = (F.when(trimmed.startswith(PROMPT), "prompt")
              .when(F.ltrim("line").startswith(EXIT_PREFIX), "exit"))
    cls = (F.when(trimmed == "FORCES:", "F")
           .when(trimmed.rlike(T.THREE_NUMBERS), "V")
           .otherwise("O"))
    s = s.select("*", closer.alias("closed_by"), cls.alias("cls"), F.when(is_energy(F.col("line")), F.col("line_no")).alias("_energy"))
    ws = Window.partitionBy("run_id", "session").orderBy("line_no")
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    upto = ws.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = s.select("*",
                 F.coalesce(F.sum(F.col("closed_by").isNotNull().cast("int")).over(before), F.lit(0)).alias("seg"),
                 F.max(F.when(F.col("cls") != "V", F.col("line_no"))).over(upto).alias("_last_other"),
                 F.max(F.when(F.col("cls") == "F", F.col("line_no"))).over(upto).alias("_marker"),
                 F.lead("line_no").over(ws).isNull().alias("_last"))
    in_block = (F.col("cls") == "V") & (F.col("_last_other") == F.col("_marker"))
    scf = F.col("line").startswith("DAV:")
    # Only lines that say something about their step are grouped, one force block at a time.
    s = s.filter(in_block | scf | (F.col("cls") == "F") | F.col("closed_by").isNotNull() | F.col("_energy").isNotNull() | F.col("_last"))
    key = ["run_id", "session", "seg"]
    row = F.when(in_block, F.struct("line_no", T.numbers("line").alias("v")))
    ends = F.col("closed_by").isNotNull() | F.col("_last")
    parts = s.groupBy(*key, "_marker").agg(
        F.count_if(scf).alias("n_scf"), F.max("_energy").alias("_energy"), F.max_by(F.trim("line"), "_energy").alias("_energy_line"),
        F.max(F.col("cls") == "F").alias("_has_block"), F.collect_list(row).alias("_rows"),
        F.max(F.when(ends, F.struct("line_no", "closed_by", "event_time"))).alias("_end"))
    last_block = F.max_by("_rows", F.when(F.size("_rows") > 0, F.col("_marker")))
    g = parts.groupBy(*key).agg(
        F.sum("n_scf").cast("int").alias("n_scf"), F.max_by("_energy_line", "_energy").alias("_energy_line"),
        F.max("_has_block").alias("_has_block"), F.max("_end").alias("_end"),
        F.transform(F.sort_array(last_block), lambda r: F.slice(r["v"], 1, 3)).alias("forces"))
    g = g.filter((F.col("n_scf") > 0) | F.col("_energy_line").isNotNull() | F.col("_has_block"))
    step = F.row_number().over(Window.partitionBy("run_id", "session").orderBy("seg"))
    closed_by = F.coalesce(F.col("_end.closed_by"), F.lit("timeout"))
    return g.select(
        "run_id", "session", step.cast("int").alias("step"), "n_scf",
        T.extract_double("_energy_line", T.ENERGY_LINE, 2).alias("free_energy"),
        T.extract_double("_energy_line", T.ENERGY_LINE, 3).alias("energy"),
        "forces", closed_by.alias("closed_by"),
        ((closed_by != "timeout") & F.col("_energy_line").isNotNull()).alias("complete"),
        F.col("_end.event_time").alias("closed_at"))


def throughput_parts(lines: DataFrame) -> DataFrame:
    """SCF iterations and energy lines by host, hour (UTC) and run. Parts of different lines
    add up, so each batch only has to count its own."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 3600) * 3600)
    return lines.groupBy("host", hour.alias("hour_start"), "run_id").agg(
        F.count_if(F.col("line").startswith("DAV:")).alias("n_scf"), F.count_if(is_energy(F.col("line"))).alias("n_steps"))


def throughput(parts: DataFrame) -> DataFrame:
    """Runs, SCF iterations and ionic steps of every host and hour with at least one line."""
    runs = parts.groupBy("host", "hour_start", "run_id").agg(F.sum("n_scf").alias("n_scf"), F.sum("n_steps").alias("n_steps"))
    return runs.groupBy("host", "hour_start").agg(F.count("*").alias("n_runs"), F.sum("n_scf").alias("n_scf"), F.sum("n_steps").alias("n_steps"))


def session_results(steps: DataFrame) -> DataFrame:
    """Per session with a complete step: the last one, its largest force component, and
    the number of complete steps."""
    g = steps.filter("complete").groupBy("run_id", "session").agg(
        F.max_by(F.struct("step", "free_energy", "energy", max_abs_component("forces").alias("max_force")), "step")
        .alias("r"), F.count(F.lit(1)).alias("n_steps"))
    return g.select("run_id", "session", "r.*", "n_steps")


def latest_session_results(sessions: DataFrame) -> DataFrame:
    """Per run: the result of its last session that has one, and the complete steps of all."""
    g = sessions.groupBy("run_id").agg(
        F.max_by(F.struct("session", "step", "free_energy", "energy", "max_force"), "session").alias("r"),
        F.sum("n_steps").alias("n_steps"))
    return g.select("run_id", "r.*", "n_steps")


def latest_results(steps: DataFrame) -> DataFrame:
    """Per run: the complete step with the largest (session, step), its largest force
    component, and the number of complete steps."""
    return latest_session_results(session_results(steps))


def run_status_events(lines: DataFrame, nsw: int = DEFAULT_NSW,
                      idle_timeout_s: float = DEFAULT_IDLE_TIMEOUT_S) -> DataFrame:
    """Lifecycle events of every run over a complete set of lines (the batch form of the
    stream job): started, restarted, step_limit_reached, finished, failed, stalled."""
    s = with_sessions(lines.select("run_id", "line_no", "line", "event_time"))
    code = exit_code(F.col("line"))
    s = s.select("*", is_banner(F.col("line")).alias("_banner"), is_energy(F.col("line")).alias("_energy"),
                 code.alias("exit_code"))
    s = s.filter(F.col("_banner") | F.col("_energy") | F.col("exit_code").isNotNull())
    ws = Window.partitionBy("run_id", "session").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    s = s.withColumn("_k", F.sum(F.col("_energy").cast("int")).over(ws))
    events = []
    banner = s.filter("_banner")
    events.append(banner.select("run_id", "session",
                                F.when(F.col("session") == 1, "started").otherwise("restarted").alias("event"),
                                "line_no", "event_time", F.lit(None).cast("int").alias("exit_code")))
    events.append(s.filter(F.col("_energy") & (F.col("_k") == nsw)).select(
        "run_id", "session", F.lit("step_limit_reached").alias("event"), "line_no", "event_time",
        F.lit(None).cast("int").alias("exit_code")))
    events.append(s.filter(F.col("exit_code").isNotNull()).select(
        "run_id", "session", F.when(F.col("exit_code") == 0, "finished").otherwise("failed").alias("event"),
        "line_no", "event_time", "exit_code"))
    last = (with_sessions(lines.select("run_id", "line_no", "line", "event_time"))
            .groupBy("run_id").agg(F.max_by(F.struct("session", "line_no", "line", "event_time"), "line_no")
                                   .alias("l")))
    table_end = lines.agg(F.max("event_time")).scalar()
    stalled = (last
               .filter(exit_code(F.col("l.line")).isNull()
                       & (table_end >= F.col("l.event_time") + F.make_interval(secs=F.lit(float(idle_timeout_s)))))
               .select("run_id", F.col("l.session").alias("session"), F.lit("stalled").alias("event"),
                       F.col("l.line_no").alias("line_no"), F.col("l.event_time").alias("event_time"),
                       F.lit(None).cast("int").alias("exit_code")))
    events.append(stalled)
    out = events[0]
    for e in events[1:]:
        out = out.unionByName(e)
    return out

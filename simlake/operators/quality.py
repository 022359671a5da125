"""Archive quality and run cost: output audits and grades, layered settings and their
violations, SCF convergence, and per-run summaries of cost and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simlake.functions import text as T
from simlake.sources.archive import complete_lines

# Markers of a usable OUTCAR; at least five lines must contain one of them.
OUTCAR_MARKERS = ["free  energy   TOTEN", "energy  without entropy", "POSITION", "TOTAL-FORCE", "FORCE on cell"]
OUTCAR_MIN_MARKER_LINES = 5

# Settings the interactive calculator needs, and the defaults it starts from.
MANDATORY = {"potim": "0", "ibrion": "-1", "iwavpr": "11", "interactive": "true", "ediffg": "0", "isif": "3"}
DEFAULTS = {"nsw": "2000", "isym": "0"}
LAYERS = ["defaults", "incar", "kpoints", "saved_params", "overrides", "mandatory"]

GRADES = ["incompatible", "minimal_support", "partial_pass", "all_pass"]


def audit_outputs(run_files: DataFrame, files: DataFrame, lines: DataFrame, xml: DataFrame,
                  candidates: DataFrame) -> DataFrame:
    """Which of each run's three outputs is usable and how far each lags the best one.

    ``candidates`` are the frame candidates of all sources (last stdout session only). All
    complete frames count, so a step with a DFT and an ML frame counts twice.
    """
    runs = run_files.select("run_id").distinct()
    c = complete_lines(lines)
    marker = F.lit(False)
    for m in OUTCAR_MARKERS:
        marker = marker | F.col("line").contains(m)
    outcar_ok = (c.filter((F.col("kind") == "outcar") & marker).groupBy("run_id")
                 .agg((F.count(F.lit(1)) >= OUTCAR_MIN_MARKER_LINES).alias("outcar_ok")))
    stdout_ok = (files.filter((F.col("kind") == "stdout") & F.col("text").isNotNull())
                 .select("run_id", F.col("text").contains("FORCES").alias("stdout_ok")))
    s = c.filter(F.col("kind") == "stdout")
    prompt = F.min(F.when(F.col("line").contains("POSITIONS: reading from stdin"), F.col("line_no"))) \
        .over(Window.partitionBy("run_id"))
    lattice_err = (s.filter(F.col("line").contains("POSITIONS: reading from stdin") | F.col("line").contains("ERROR"))
                   .withColumn("_prompt", prompt)
                   .groupBy("run_id")
                   .agg(F.max(F.col("line").contains("ERROR") & (F.col("line_no") > F.col("_prompt")))
                        .alias("_err")))
    xml_ok = xml.groupBy("run_id").agg(F.lit(True).alias("xml_ok"))
    steps = (candidates.filter("complete").groupBy("run_id")
             .agg(*[F.sum(F.when(F.col("source") == src, F.col("n_frames"))).cast("int").alias(f"{src}_steps")
                    for src in ("xml", "outcar", "stdout")]))
    a = (runs.join(xml_ok, "run_id", "left").join(outcar_ok, "run_id", "left")
         .join(stdout_ok, "run_id", "left").join(lattice_err, "run_id", "left").join(steps, "run_id", "left"))
    a = a.select("run_id",
                 *[F.coalesce(F.col(k), F.lit(False)).alias(k) for k in ("xml_ok", "outcar_ok", "stdout_ok")],
                 (F.coalesce(F.col("stdout_ok"), F.lit(False)) & ~F.coalesce(F.col("_err"), F.lit(False)))
                 .alias("lattice_ok"),
                 *[F.coalesce(F.col(f"{k}_steps"), F.lit(0)).alias(f"{k}_steps") for k in ("xml", "outcar", "stdout")])
    best = F.greatest("xml_steps", "outcar_steps", "stdout_steps")
    for k in ("xml", "outcar", "stdout"):
        a = a.withColumn(f"steps_behind_{k}", (best - F.col(f"{k}_steps")).cast("int"))
    return a


def grade_runs(audit: DataFrame) -> DataFrame:
    """Four-level compatibility grade, checked in order, and the lattice-input grade."""
    grade = (F.when(~F.col("stdout_ok"), "incompatible")
             .when(~F.col("outcar_ok"), "minimal_support")
             .when(~F.col("xml_ok"), "partial_pass")
             .otherwise("all_pass"))
    return audit.select("run_id", grade.alias("grade"),
                        F.when(F.col("lattice_ok"), "all_pass").otherwise("incompatible").alias("lattice_grade"))


def _typed(c: F.Column) -> F.Column:
    """Canonical text of a setting for comparison: numbers as doubles, INCAR booleans as
    true/false, anything else trimmed, unquoted and lower-cased."""
    v = F.trim(F.regexp_replace(c, r'^"|"$', ""))
    num = T.to_double(v)
    b = F.upper(F.regexp_replace(v, r"\.", ""))
    return (F.when(num.isNotNull(), num.cast("string"))
            .when(b.isin("T", "TRUE"), "true")
            .when(b.isin("F", "FALSE"), "false")
            .otherwise(F.lower(v)))


def _json_layer(files: DataFrame, kind: str, rank: int) -> DataFrame:
    j = files.filter((F.col("kind") == kind) & F.col("text").isNotNull())
    j = j.select("run_id", F.from_json("text", "map<string,string>").alias("m"))
    top = j.select("run_id", F.explode("m").alias("key", "value"))
    custom = (top.filter(F.lower("key") == "custom")
              .select("run_id", F.explode(F.from_json("value", "map<string,string>")).alias("key", "value"))
              .select("run_id", "key", "value", F.lit(1).alias("sub")))
    top = top.filter(F.lower("key") != "custom").withColumn("sub", F.lit(0))
    both = top.unionByName(custom).select("run_id", F.lower(F.trim("key")).alias("key"), "value", "sub")
    return both.select("run_id", "key", "value", F.lit(kind).alias("layer"), F.lit(rank).alias("rank"), "sub")


def settings_layers(run_files: DataFrame, files: DataFrame, inputs: DataFrame) -> DataFrame:
    """Every setting of every run in every layer: (run_id, key, value, layer, rank, sub)."""
    runs = run_files.select("run_id").distinct()

    def const(d, name):
        pairs = F.create_map(*[F.lit(x) for kv in d.items() for x in kv])
        return runs.select("run_id", F.explode(pairs).alias("key", "value"), F.lit(name).alias("layer"),
                           F.lit(LAYERS.index(name)).alias("rank"), F.lit(0).alias("sub"))

    inp = (inputs.filter(F.col("layer").isin("incar", "kpoints"))
           .select("run_id", "key", "value", "layer",
                   F.when(F.col("layer") == "incar", 1).otherwise(2).alias("rank"), F.lit(0).alias("sub")))
    return (const(DEFAULTS, "defaults").unionByName(inp)
            .unionByName(_json_layer(files, "saved_params", 3))
            .unionByName(_json_layer(files, "overrides", 4))
            .unionByName(const(MANDATORY, "mandatory")))


def merge_params(layers: DataFrame) -> DataFrame:
    """Effective value per (run_id, key) from the highest layer, the winning layer, and
    whether a lower layer conflicts with a mandatory value."""
    mand = F.max(F.when(F.col("layer") == "mandatory", _typed(F.col("value"))))
    lower_vals = F.collect_set(F.when(F.col("layer") != "mandatory", _typed(F.col("value"))))
    g = layers.groupBy("run_id", "key").agg(
        F.max_by(F.struct("value", "layer"), F.struct("rank", "sub")).alias("w"),
        mand.alias("_mand"), lower_vals.alias("_lower"))
    conflict = F.coalesce(F.exists("_lower", lambda v: v != F.col("_mand")), F.lit(False)) & F.col("_mand").isNotNull()
    return g.select("run_id", "key", F.col("w.value").alias("value"), F.col("w.layer").alias("layer"),
                    conflict.alias("conflict"))


def validate_params(layers: DataFrame, overwrite: bool = True) -> DataFrame:
    """Settings violations: conflicts with mandatory values, a step limit of 0 or 1, and
    symmetry switched on."""
    below = (layers.filter(F.col("layer") != "mandatory").groupBy("run_id", "key")
             .agg(F.max_by("value", F.struct("rank", "sub")).alias("found")))
    merged = merge_params(layers)
    # The highest lower layer whose value differs from the mandatory one.
    wrong = (layers.filter(F.col("layer") != "mandatory")
             .join(merged.filter("conflict").select("run_id", "key", F.col("value").alias("needed")), ["run_id", "key"])
             .filter(_typed(F.col("value")) != _typed(F.col("needed")))
             .groupBy("run_id", "key").agg(F.max_by("value", F.struct("rank", "sub")).alias("found")))
    mand = (merged.filter("conflict").join(wrong, ["run_id", "key"], "left")
            .select("run_id", F.lit("mandatory").alias("rule"), "key", "found",
                    F.col("value").alias("effective_value"),
                    F.lit("warning" if overwrite else "error").alias("severity")))
    num = T.to_double("found")
    nsw = (below.filter((F.col("key") == "nsw") & num.isin(0.0, 1.0))
           .select("run_id", F.lit("nsw_small").alias("rule"), "key", "found",
                   F.lit("1").alias("effective_value"), F.lit("warning").alias("severity")))
    isym = (below.filter((F.col("key") == "isym") & (num > 0))
            .select("run_id", F.lit("isym_positive").alias("rule"), "key", "found",
                    F.col("found").alias("effective_value"), F.lit("warning").alias("severity")))
    return mand.unionByName(nsw).unionByName(isym)


def scf_converged(scf_outcar: DataFrame, props: DataFrame) -> DataFrame:
    """Whether each OUTCAR step's last energy changes are both strictly below EDIFF in size."""
    last = (scf_outcar.groupBy("run_id", "step")
            .agg(F.max_by(F.struct("d_energy", "d_eps"), "line_no").alias("l")))
    out = last.join(props.select("run_id", "ediff"), "run_id", "left")
    known = F.col("l.d_energy").isNotNull() & F.col("l.d_eps").isNotNull() & F.col("ediff").isNotNull()
    conv = F.when(known, (F.abs("l.d_energy") < F.col("ediff")) & (F.abs("l.d_eps") < F.col("ediff")))
    return out.select("run_id", "step", F.col("l.d_energy").alias("last_d_energy"),
                      F.col("l.d_eps").alias("last_d_eps"), "ediff", conv.alias("converged"))


def time_overhead(timings: DataFrame) -> DataFrame:
    """Step-loop time, CPU overhead (CPU minus loops) and turnaround (elapsed minus CPU)."""
    n_loops = F.count_if(F.col("loop_no") > 0)
    g = timings.groupBy("run_id").agg(
        n_loops.cast("int").alias("n_loops"), F.sum("loop_s").alias("loop_s"),
        F.max("cpu_s").alias("cpu_s"), F.max("wall_s").alias("wall_s"))
    return g.select("run_id", "n_loops", "loop_s", "cpu_s", "wall_s",
                    (F.col("cpu_s") - F.col("loop_s")).alias("cpu_overhead_s"),
                    (F.col("wall_s") - F.col("cpu_s")).alias("turnaround_s"))


def run_summary(lines: DataFrame, final: DataFrame, scf_steps: DataFrame, timings: DataFrame,
                sessions: DataFrame, outcar_runs: DataFrame | None = None) -> DataFrame:
    """Final energy, steps, SCF total, loop/CPU/elapsed time, sessions and outcome per run."""
    if outcar_runs is None:
        outcar_runs = lines.filter(F.col("kind") == "outcar").select("run_id").distinct()
    has_outcar = outcar_runs.withColumn("_o", F.lit(True))
    f = final.select("run_id", F.col("free_energy").alias("final_energy"), F.col("step").alias("n_steps"))
    scf = scf_steps.groupBy("run_id").agg(F.sum("n_scf").cast("long").alias("_scf"))
    t = timings.groupBy("run_id").agg(F.sum("loop_s").alias("loop_s"), F.max("cpu_s").alias("cpu_s"),
                                      F.max("wall_s").alias("wall_s"))
    s = sessions.groupBy("run_id").agg(F.count(F.lit(1)).cast("int").alias("n_sessions"),
                                       F.max_by("outcome", "session").alias("outcome"))
    keys = (f.select("run_id").unionByName(scf.select("run_id")).unionByName(t.select("run_id"))
            .unionByName(s.select("run_id")).distinct())
    out = (keys.join(f, "run_id", "left").join(scf, "run_id", "left").join(t, "run_id", "left")
           .join(s, "run_id", "left").join(has_outcar, "run_id", "left"))
    return out.select("run_id", "final_energy", F.col("n_steps").cast("int"),
                      F.when(F.col("_o"), F.coalesce("_scf", F.lit(0))).cast("long").alias("n_scf"),
                      "loop_s", "cpu_s", "wall_s",
                      F.coalesce("n_sessions", F.lit(0)).cast("int").alias("n_sessions"), "outcome")


def reject_report(*rejects: DataFrame) -> DataFrame:
    """Reject rows counted by (kind, reason), with the number of distinct runs."""
    allr = rejects[0].select("run_id", "kind", "reason")
    for r in rejects[1:]:
        allr = allr.unionByName(r.select("run_id", "kind", "reason"))
    return allr.groupBy("kind", "reason").agg(F.count(F.lit(1)).alias("n_rows"),
                                              F.countDistinct("run_id").alias("n_runs"))


def run_quality_audit(run_files: DataFrame, grades: DataFrame, audit: DataFrame, rejects: DataFrame) -> DataFrame:
    """Grade, largest lag, reject count, extra copies and stale-OUTCAR flag per run."""
    copies = run_files.groupBy("run_id").agg(
        (F.count(F.lit(1)) - F.countDistinct("kind")).alias("n_copies"))
    rj = rejects.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_rejects"))
    out = (audit.join(grades, "run_id").join(copies, "run_id", "left").join(rj, "run_id", "left"))
    return out.select("run_id", "grade",
                      F.greatest("steps_behind_xml", "steps_behind_outcar", "steps_behind_stdout").alias("max_lag"),
                      F.coalesce("n_rejects", F.lit(0)).cast("long").alias("n_rejects"),
                      F.col("n_copies").cast("long"),
                      (F.col("outcar_ok") & (F.col("steps_behind_outcar") > 0)).alias("stale_outcar"))


def scf_warm_start(scf_steps: DataFrame) -> DataFrame:
    """How much a run saves by starting each ionic step from the previous wavefunction:
    SCF iterations of the first step against the mean of the later steps."""
    first = scf_steps.groupBy("run_id").agg(F.min("step").alias("_first_step"))
    g = scf_steps.join(first, "run_id").groupBy("run_id").agg(
        F.min_by("n_scf", "step").alias("first_scf"),
        F.avg(F.when(F.col("step") > F.col("_first_step"), F.col("n_scf"))).alias("later_mean_scf"),
        F.count(F.lit(1)).alias("n_steps"))
    return g.select("run_id", "n_steps", "first_scf", "later_mean_scf",
                    F.when(F.col("first_scf") > 0, 1.0 - F.col("later_mean_scf") / F.col("first_scf"))
                    .alias("saving_share"))


def run_quality_trend(run_files: DataFrame, grades: DataFrame) -> DataFrame:
    """Runs per grade by the UTC day of their latest file change, with the day's share of
    fully usable runs, to see whether newer runs are healthier."""
    last = run_files.groupBy("run_id").agg(F.max("modified_at").alias("_last"))
    # Days since the epoch from the instant itself, so the day does not move with the
    # session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("_last") / 86400).cast("int"))
    g = grades.join(last, "run_id").withColumn("day", day)
    counts = g.groupBy("day").pivot("grade", GRADES).agg(F.count(F.lit(1)))
    counts = counts.fillna(0, subset=GRADES)
    total = sum((F.col(k) for k in GRADES), F.lit(0))
    return counts.select("day", *[F.col(k).cast("long").alias(f"n_{k}") for k in GRADES],
                         total.cast("long").alias("n_runs"),
                         (F.col("all_pass") / total).alias("all_pass_share"))

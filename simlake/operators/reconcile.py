"""Reconciling results across a run's three outputs, and the per-step statistics built on them.

A step can be reported by vasprun.xml, by OUTCAR and by stdout, each possibly cut or
lagging. The best source per step is picked with one grouping over the union of
candidate frames (a full outer join written as ``groupBy`` + ``min_by``), so no
pairwise joins between the sources are needed. All inputs are keyed by ``run_id``
first and come from the same run-partitioned lines, so these groupings do not shuffle
the raw data again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simlake.functions import text as T
from simlake.functions.vectors import max_abs, max_abs_component, max_row_norm, norm, sub, vector_sum
from simlake.operators.outcar import mlff_flags, outcar_frames
from simlake.operators.stdout import stdout_frames, stdout_lines
from simlake.operators.xml import xml_frames

SOURCES = ["xml", "outcar", "stdout"]
NOT_CHOSEN = 9
GEOMETRY = ["cell", "positions"]
_CANDIDATE = ["run_id", "step", "priority", "source", "origin", "free_energy", "energy", "forces", "stress",
              "complete", "evidence_line", "n_frames"]


def last_sessions(lines: DataFrame) -> DataFrame:
    """Number of the last process session of each run's stdout (banners, at least 1)."""
    s = stdout_lines(lines)
    return (s.groupBy("run_id")
            .agg(F.greatest(F.lit(1), F.count_if(T.is_banner("line"))).cast("int").alias("last_session")))


def frame_candidates(lines: DataFrame, files: DataFrame, inputs: DataFrame, geometry: bool = False) -> DataFrame:
    """All frames of all three sources in one shape, with a priority (1 xml, 2 outcar, 3 stdout).
    A step has one candidate for each source; ``n_frames`` counts the frames it stands for.
    With ``geometry`` they carry their cell and positions, which stdout doesn't print.

    Stdout frames are taken from the run's last session only, since OUTCAR and XML are
    rewritten by every restart. XML frames of runs with the ML force field on are listed
    with priority ``NOT_CHOSEN``: they show the file's progress but are never a result.
    """
    ml = mlff_flags(inputs)
    shape = GEOMETRY if geometry else []
    candidate = _CANDIDATE + shape
    x = (xml_frames(files).join(ml, "run_id", "left")
         .select("run_id", "step", F.when(F.col("mlff_on"), NOT_CHOSEN).otherwise(1).alias("priority"), F.lit("xml").alias("source"),
                 F.lit("dft").alias("origin"), "free_energy", "energy", "forces", "stress",
                 (F.col("free_energy").isNotNull() & F.col("energy").isNotNull()
                  & (F.coalesce(F.size("forces"), F.lit(0)) > 0)).alias("complete"),
                 F.lit(0).alias("evidence_line"), F.lit(1).alias("n_frames"), *shape))
    o = (outcar_frames(lines)
         .select("run_id", "step", F.lit(2).alias("priority"), F.lit("outcar").alias("source"),
                 "origin", "free_energy", "energy", "forces", "stress", "complete",
                 F.col("fc_line").alias("evidence_line"), F.lit(1).alias("n_frames"), *shape,
                 (F.col("origin") == "dft").alias("_dft"), "block"))
    # Per step: the last complete DFT block, else the last complete ML block; a step
    # without a complete block keeps its first block, as evidence for the rejects.
    o = (o.groupBy("run_id", "step")
         .agg(F.max_by(F.struct(*candidate[2:]), F.when(F.col("complete"), F.struct("_dft", "block"))).alias("c"),
              F.min_by(F.struct(*candidate[2:]), "block").alias("first"),
              F.count_if("complete").cast("int").alias("n_complete"))
         .select("run_id", "step", F.coalesce("c", "first").alias("c"), "n_complete")
         .select("run_id", "step", "c.*", "n_complete")
         .withColumn("n_frames", F.greatest("n_complete", "n_frames")).drop("n_complete"))
    s = (stdout_frames(lines).join(last_sessions(lines), "run_id")
         .filter(F.col("session") == F.col("last_session"))
         .select("run_id", "step", F.lit(3).alias("priority"), F.lit("stdout").alias("source"),
                 F.lit("dft").alias("origin"), "free_energy", "energy", "forces",
                 F.lit(None).cast("array<double>").alias("stress"), "complete",
                 F.col("line_no").alias("evidence_line"), F.lit(1).alias("n_frames"), *[F.lit(None).cast("array<array<double>>").alias(c) for c in shape]))
    return x.unionByName(o.select(*candidate)).unionByName(s)


def reconcile_step_results(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Best complete frame per (run_id, step): XML, then OUTCAR, then stdout.

    Energies and forces come together from the chosen source, and so do cell and positions
    if the candidates carry them; stress comes from XML, else from the OUTCAR frame of the
    same step. Steps without any complete frame go to the rejects.
    """
    geometry = [c for c in GEOMETRY if c in candidates.columns]
    best = F.min_by(F.struct("source", "origin", "free_energy", "energy", "forces", *geometry),
                    F.when(F.col("complete"), F.col("priority")))
    stress = F.min_by(F.struct("stress", "source"),
                      F.when(F.col("complete") & (F.col("priority") <= 2) & F.col("stress").isNotNull(),
                             F.col("priority")))
    g = candidates.filter(F.col("priority") < NOT_CHOSEN).groupBy("run_id", "step").agg(
        best.alias("b"), stress.alias("s"),
        F.min_by(F.struct("source", "evidence_line"), "priority").alias("seen"))
    results = (g.filter(F.col("b").isNotNull())
               .select("run_id", "step", "b.source", "b.origin", "b.free_energy", "b.energy", "b.forces",
                       F.col("s.stress").alias("stress"), F.col("s.source").alias("stress_source"), *[f"b.{c}" for c in geometry]))
    rejects = (g.filter(F.col("b").isNull())
               .select("run_id", F.col("seen.source").alias("kind"),
                       F.col("seen.evidence_line").cast("int").alias("line_no"),
                       F.lit("no_complete_frame").alias("reason")))
    return results, rejects


def final_results(results: DataFrame) -> DataFrame:
    """The reconciled row with the largest step of every run."""
    cols = ["step", "source", "origin", "free_energy", "energy", "forces", "stress"]
    return (results.groupBy("run_id").agg(F.max_by(F.struct(*cols), "step").alias("r"))
            .select("run_id", *[F.col(f"r.{c}").alias(c) for c in cols]))


def archive_final_results(final: DataFrame) -> DataFrame:
    """Final energy, largest force component and largest per-atom force norm, with the source."""
    return final.select("run_id", "step", "free_energy",
                        max_abs_component("forces").alias("max_force"),
                        max_row_norm("forces").alias("max_force_norm"), "source")


def force_stats(results: DataFrame) -> DataFrame:
    """Largest force component and norm, net force and largest stress component per step."""
    return results.select("run_id", "step", F.size("forces").cast("int").alias("n_atoms"),
                          max_abs_component("forces").alias("max_component"),
                          max_row_norm("forces").alias("max_norm"),
                          norm(vector_sum("forces")).alias("net_force"),
                          max_abs(F.col("stress")).alias("max_stress"))


def first_converged_step(stats: DataFrame, scf_steps: DataFrame, fmax: float = 0.05,
                         measure: str = "component") -> DataFrame:
    """First step whose largest force (component or norm) is <= fmax, and the SCF
    iterations spent up to and including it."""
    metric = {"component": "max_component", "norm": "max_norm"}[measure]
    first = (stats.groupBy("run_id")
             .agg(F.min(F.when(F.col(metric) <= fmax, F.col("step"))).alias("conv_step")))
    scf = (stats.select("run_id", "step")
           .join(scf_steps.select("run_id", "step", "n_scf"), ["run_id", "step"], "full")
           .join(first, "run_id")
           .groupBy("run_id")
           .agg(F.sum(F.when(F.col("step") <= F.col("conv_step"), F.coalesce("n_scf", F.lit(0))))
                .cast("long").alias("scf_to_reach")))
    return (first.join(scf, "run_id", "left")
            .select("run_id", F.col("conv_step").cast("int").alias("step"),
                    F.col("conv_step").cast("int").alias("steps_to_reach"),
                    F.when(F.col("conv_step").isNotNull(), F.coalesce("scf_to_reach", F.lit(0)).cast("long"))
                    .alias("scf_to_reach")))


def in_user_order(values: str, resort: str = "resort") -> tuple[F.Column, F.Column]:
    """A per-atom array put from file order into the user's order, user[j] = file[resort[j]],
    and whether ``resort`` is a permutation of the array's places; if not, the order stays."""
    n = F.size(values)
    fits = (F.col(resort).isNotNull() & (F.size(resort) == n) & (F.size(F.array_distinct(resort)) == n)
            & F.forall(resort, lambda i: i.isNotNull() & (i >= 0) & (i < n)))
    fits = F.coalesce(fits, F.lit(False))
    return F.when(fits, F.transform(resort, lambda i: F.get(F.col(values), i))).otherwise(F.col(values)), fits


def restore_atom_order(results: DataFrame, sorts: DataFrame) -> DataFrame:
    """Per-atom forces in the user's atom order: user[j] = file[resort[j]].

    Runs without a sort file, or with one that is no permutation of the atoms, keep file
    order and report permuted = false.
    """
    r = results.select("run_id", "step", "forces").join(sorts, "run_id", "left")
    user, permuted = in_user_order("forces")
    r = r.select("run_id", "step", permuted.alias("permuted"), F.posexplode(user).alias("atom_idx", "f"))
    return r.select("run_id", "step", F.col("atom_idx").cast("int"), F.col("f")[0].alias("fx"),
                    F.col("f")[1].alias("fy"), F.col("f")[2].alias("fz"), "permuted")


def compare_frames(frames: DataFrame, e_tol: float = 0.01, f_tol: float = 0.05, s_tol: float = 0.001) -> DataFrame:
    """ML against DFT frames of the same step: energy, largest per-atom force and
    stress errors, and whether all are within tolerance."""
    c = frames.filter("complete")

    def pick(origin):
        return F.max_by(F.struct("free_energy", "forces", "stress"),
                        F.when(F.col("origin") == origin, F.col("block")))

    g = c.groupBy("run_id", "step").agg(pick("ml").alias("m"), pick("dft").alias("d"))
    g = g.filter(F.col("m").isNotNull() & F.col("d").isNotNull())
    same = F.size("m.forces") == F.size("d.forces")
    e = F.when(same, F.abs(F.col("m.free_energy") - F.col("d.free_energy")))
    f = F.when(same, F.array_max(F.zip_with("m.forces", "d.forces", lambda a, b: norm(sub(a, b)))))
    s = F.when(same, norm(sub(F.col("m.stress"), F.col("d.stress"))))
    g = g.select("run_id", "step", e.alias("energy_error"), f.alias("force_error"), s.alias("stress_error"))
    passed = (F.col("energy_error") <= e_tol) & (F.col("force_error") <= f_tol) & (F.col("stress_error") <= s_tol)
    return g.withColumn("passed", F.coalesce(passed, F.lit(False)))


def ml_frame_counts(lines: DataFrame, frames: DataFrame, results: DataFrame,
                    runs: DataFrame | None = None) -> DataFrame:
    """Per run with an OUTCAR: complete DFT and ML blocks, reconciled steps by origin,
    and the origin of the last reconciled step."""
    if runs is None:
        runs = lines.filter(F.col("kind") == "outcar").select("run_id").distinct()
    f = (frames.filter("complete").groupBy("run_id")
         .agg(F.count_if(F.col("origin") == "dft").alias("dft_frames"),
              F.count_if(F.col("origin") == "ml").alias("ml_frames")))
    r = (results.groupBy("run_id")
         .agg(F.count_if(F.col("origin") == "dft").alias("dft_steps"),
              F.count_if(F.col("origin") == "ml").alias("ml_steps"),
              F.max_by("origin", "step").alias("last_origin")))
    out = runs.join(f, "run_id", "left").join(r, "run_id", "left")
    return out.select("run_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                  for c in ("dft_frames", "ml_frames", "dft_steps", "ml_steps")], "last_origin")


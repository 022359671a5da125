"""Trajectories of archived runs, and what can be decided from them: where to restart a run,
whether a driver's own trajectory file agrees, and how well the ML force field does."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simlake.functions.vectors import norm, sub
from simlake.operators.reconcile import in_user_order

CONVERGED_FORCE = 0.05
STRUCTURE = ["cell", "symbols", "positions"]


def run_trajectories(results: DataFrame, structures: DataFrame, sorts: DataFrame) -> DataFrame:
    """Structure, energies and forces of every reconciled step, in the user's atom order.

    ``results`` carry the cell and positions of their frames (NULL from stdout). Symbols are
    those of the run's input structure, NULL if it is missing or has another atom count. No
    step is left out. Atoms stay in file order if the sort file doesn't fit the forces.
    """
    steps = results.join(structures.select("run_id", "symbols"), "run_id", "left").join(sorts.select("run_id", "resort"), "run_id", "left")
    n = F.size("forces")
    fits = in_user_order("forces")[1]
    steps = steps.withColumn("symbols", F.when(F.size("symbols") == n, F.col("symbols"))).withColumn("resort", F.when(fits, F.col("resort")))
    return steps.select(
        "run_id", "step", "source", "cell", *[in_user_order(c)[0].alias(c) for c in ("symbols", "positions")],
        "free_energy", "energy", in_user_order("forces")[0].alias("forces"))


def restart_plan(runs: DataFrame, stats: DataFrame, sessions: DataFrame, trajectories: DataFrame, structures: DataFrame, sorts: DataFrame,
                 fmax: float = CONVERGED_FORCE) -> DataFrame:
    """For every run whether it is done, failed or can be restarted, and the structure to
    restart from.

    A run is done when the largest force component of its last step is at most ``fmax``, and
    failed when it isn't and its last process session failed. The structure is that of the
    last step with cell, symbols and positions, else the input structure (``from_step`` 0).
    """
    last = stats.groupBy("run_id").agg(F.max("step").alias("last_step"), F.max_by("max_component", "step").alias("max_component"))
    outcome = sessions.groupBy("run_id").agg(F.max_by("outcome", "session").alias("outcome"))
    whole = trajectories.where("cell is not null and symbols is not null and positions is not null")
    reached = whole.groupBy("run_id").agg(F.max_by(F.struct("step", *STRUCTURE), "step").alias("reached"))
    start = structures.join(sorts.select("run_id", "resort"), "run_id", "left").select(
        "run_id", F.struct(F.lit(0).alias("step"), "cell", *[in_user_order(c)[0].alias(c) for c in ("symbols", "positions")]).alias("start"))
    plan = runs.select("run_id").distinct()
    for part in (last, outcome, reached, start):
        plan = plan.join(part, "run_id", "left")
    action = F.when(F.col("max_component") <= fmax, "done").when(F.col("outcome") == "failed", "failed").otherwise("restart")
    return plan.withColumn("from", F.coalesce("reached", "start")).select(
        "run_id", "last_step", "max_component", action.alias("action"), F.col("from.step").alias("from_step"), *[F.col(f"from.{c}").alias(c) for c in STRUCTURE])


def trajectory_end_check(files: DataFrame, frames: DataFrame, trajectories: DataFrame) -> DataFrame:
    """Each run's newest trajectory file against the last result of the run's own output.

    ``frames`` are those of ``files`` (xyz_id, run_id, modified_at). Differences are rounded
    to 4 decimals, and NULL where a side is missing; forces also if the atom counts differ.
    """
    current = files.groupBy("run_id").agg(F.max_by("xyz_id", F.struct("modified_at", "xyz_id")).alias("xyz_id"))
    values = F.struct("energy", "forces", "symbols")
    ends = frames.groupBy("xyz_id").agg(F.count("*").alias("n_frames"), F.max_by(values, "frame").alias("file"))
    results = trajectories.groupBy("run_id").agg(F.max_by(values, "step").alias("run"))
    both = current.join(ends, "xyz_id", "left").join(results, "run_id", "left")
    apart = F.when(F.size("file.forces") == F.size("run.forces"), F.array_max(F.zip_with("file.forces", "run.forces", lambda a, b: norm(sub(a, b)))))
    return both.select(
        "run_id", F.coalesce("n_frames", F.lit(0)).cast("long").alias("n_frames"),
        F.round(F.abs(F.col("file.energy") - F.col("run.energy")), 4).alias("energy_diff"), F.round(apart, 4).alias("force_diff"),
        (F.col("file.symbols") == F.col("run.symbols")).alias("same_symbols"))


def ml_force_errors(frames: DataFrame, structures: DataFrame) -> DataFrame:
    """Force error of the ML force field against DFT for each element, over all atoms of all
    steps that have a complete frame of both.

    Steps whose frames and input structure don't all have the same atom count are left out.
    """
    def last(origin: str) -> Column:
        return F.max_by("forces", F.when(F.col("origin") == origin, F.col("block"))).alias(origin)

    pairs = frames.where("complete").groupBy("run_id", "step").agg(last("ml"), last("dft")).join(structures.select("run_id", "symbols"), "run_id")
    same = (F.size("ml") == F.size("dft")) & (F.size("ml") == F.size("symbols"))
    atoms = pairs.where(same).select("run_id", F.explode(F.arrays_zip("symbols", F.zip_with("ml", "dft", sub).alias("error"))).alias("atom"))
    # One row for each run and element first, so that counting runs needs no rows of atoms.
    error = F.col("atom.error")
    parts = atoms.groupBy("run_id", F.col("atom.symbols").alias("element")).agg(
        F.count("*").alias("n_atoms"), F.sum(F.aggregate(error, F.lit(0.0), lambda s, x: s + F.abs(x))).alias("absolute"),
        F.sum(F.aggregate(error, F.lit(0.0), lambda s, x: s + x * x)).alias("squared"), F.max(norm(error)).alias("largest"))
    n = F.sum("n_atoms")
    return parts.groupBy("element").agg(
        n.alias("n_atoms"), F.count("*").alias("n_runs"), (F.sum("absolute") / (3 * n)).alias("mae"),
        F.sqrt(F.sum("squared") / (3 * n)).alias("rmse"), F.max("largest").alias("max_error"))

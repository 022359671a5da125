"""Parameter-sweep analytics over the appended benchmark log.

Every finished attempt of a (system, sample, method) is one row of the log; repeats and
reruns are common. All reductions here are grouped aggregations with map-side partial
aggregation (``max_by``, ``sum``, ``count``), so a key that holds a large share of the
rows is combined inside each task before the shuffle instead of landing whole in one
task, as a window over that key would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simlake.functions.grid import pair_with

KEY = ["system", "sample", "method"]
STRUCTURE = ["system", "sample"]
BASELINE = "file+bfgs"
METRICS = ["wall_s", "n_steps", "n_scf", "time_ratio", "steps_ratio", "scf_ratio"]

_FIELDS = ["result_id", "run_id", "n_atoms", "energy", "n_steps", "n_scf", "wall_s", "error", "finished_at"]


def _no_nan(c: F.Column) -> F.Column:
    return F.when(~F.isnan(c), c)


def is_failed(energy: F.Column, error: F.Column) -> F.Column:
    """An attempt failed when it reports an error or no usable energy."""
    return error.isNotNull() | energy.isNull() | F.isnan(energy)


def latest_sweep_results(sweep: DataFrame) -> DataFrame:
    """One current row per (system, sample, method): the latest report, then larger
    result_id; failed rows carry NULL measurements."""
    g = sweep.groupBy(*KEY).agg(
        F.max_by(F.struct(*_FIELDS), F.struct("finished_at", "result_id")).alias("r"),
        F.count(F.lit(1)).alias("n_reports"))
    failed = is_failed(F.col("r.energy"), F.col("r.error"))
    g = g.select(*KEY, "r.*", failed.alias("failed"), "n_reports")

    def measured(c):
        v = _no_nan(F.col(c)) if c in ("energy", "wall_s") else F.col(c)
        return F.when(~F.col("failed"), v).alias(c)

    return g.select(*KEY, "result_id", "run_id", "n_atoms", measured("energy"), measured("n_steps"),
                    measured("n_scf"), measured("wall_s"), "failed", "n_reports", "error")


def _ratio(a: F.Column, b: F.Column) -> F.Column:
    return F.when(b != 0, a.cast("double") / b.cast("double"))


def _with_baseline(latest: DataFrame, baseline: str) -> DataFrame:
    base = latest.filter(F.col("method") == baseline).select(
        *STRUCTURE, *[F.col(c).alias(f"b_{c}") for c in ("energy", "n_steps", "n_scf", "wall_s", "failed")])
    return latest.join(base, STRUCTURE, "left")


def compare_to_baseline(latest: DataFrame, baseline: str = BASELINE) -> DataFrame:
    """Time, step and SCF ratios and SCF difference against the baseline method on the
    same structure; NULL wherever either side failed or is missing."""
    j = _with_baseline(latest, baseline)
    ok = ~F.col("failed") & ~F.coalesce(F.col("b_failed"), F.lit(True))
    return j.select(*KEY, "n_atoms",
                    F.when(ok, _ratio(F.col("wall_s"), F.col("b_wall_s"))).alias("time_ratio"),
                    F.when(ok, _ratio(F.col("n_steps"), F.col("b_n_steps"))).alias("steps_ratio"),
                    F.when(ok, _ratio(F.col("n_scf"), F.col("b_n_scf"))).alias("scf_ratio"),
                    F.when(ok, F.col("n_scf").cast("long") - F.col("b_n_scf").cast("long")).alias("scf_diff"))


def method_energy_agreement(latest: DataFrame, baseline: str = BASELINE) -> DataFrame:
    """Energy difference of each method from the baseline on the same structure, also per atom."""
    j = _with_baseline(latest, baseline).filter(F.col("method") != baseline)
    ok = ~F.col("failed") & ~F.coalesce(F.col("b_failed"), F.lit(True))
    d = F.when(ok, F.col("energy") - F.col("b_energy"))
    return j.select(*KEY, d.alias("d_energy"),
                    F.when(F.col("n_atoms") != 0, d / F.col("n_atoms")).alias("d_energy_per_atom"))


def sweep_stats(latest: DataFrame, compared: DataFrame) -> DataFrame:
    """Count, mean, minimum and maximum of each cost metric by size and method over
    non-NULL values, so relative cost is a mean of per-structure ratios."""
    j = latest.select(*KEY, "n_atoms", "wall_s", "n_steps", "n_scf").join(
        compared.select(*KEY, "time_ratio", "steps_ratio", "scf_ratio"), KEY)
    long = j.select("n_atoms", "method", *[F.col(m).cast("double").alias(m) for m in METRICS]).unpivot(
        ["n_atoms", "method"], METRICS, "metric", "value")
    return long.groupBy("n_atoms", "method", "metric").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"))


def best_method(latest: DataFrame, metric: str = "wall_s") -> DataFrame:
    """Methods with the smallest total of ``metric`` over successful samples, per system; ties kept."""
    if metric not in ("wall_s", "n_scf"):
        raise ValueError("metric must be 'wall_s' or 'n_scf'")
    totals = (latest.groupBy("system", "method")
              .agg(F.sum(F.when(~F.col("failed"), F.col(metric).cast("double"))).alias("total")))
    best = totals.groupBy("system").agg(F.min("total").alias("_best"))
    return (totals.join(best, "system")
            .filter(F.col("total") == F.col("_best"))
            .select("system", "method", "total"))


def union_results(sweep: DataFrame, summary: DataFrame) -> DataFrame:
    """Sweep attempts and archived run summaries stacked by column name, duplicates kept."""
    s = sweep.select(F.lit("sweep").alias("origin"), "run_id", "system", "sample", "method", "energy",
                     "n_steps", F.col("n_scf").cast("long").alias("n_scf"), "wall_s", "error")
    a = summary.select(F.lit("archive").alias("origin"), "run_id", F.col("final_energy").alias("energy"),
                       "n_steps", "n_scf", "wall_s")
    return s.unionByName(a, allowMissingColumns=True).select(
        "origin", "run_id", "system", "sample", "method", "energy", "n_steps", "n_scf", "wall_s", "error")


def sweep_grid(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Every combination of the rows of the given dimension tables (such as structures,
    sizes, samples and methods), with a ``task_key``: the SHA-256 of the combination's
    values, stable across runs so results can be cached by it.

    Each further dimension is paired through hash buckets of the grid so far, never
    as a cross join that one task would have to build.
    """
    grid = first
    for d in others:
        grid = pair_with(grid, d, grid.columns)
    key = F.sha2(F.to_json(F.struct(*[F.col(c) for c in grid.columns])), 256)
    return grid.withColumn("task_key", key)


def pending_work(sweep: DataFrame) -> DataFrame:
    """Every (system, sample) with every method seen in the log: 'cached' when a
    successful attempt exists, else 'todo', with the number of attempts."""
    structures = sweep.select(*STRUCTURE).distinct()
    methods = sweep.select("method").distinct()
    tasks = sweep_grid(structures, methods).drop("task_key")
    attempts = sweep.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.max(~is_failed(F.col("energy"), F.col("error"))).alias("_done"))
    out = tasks.join(attempts, KEY, "left")
    return out.select(*KEY, F.when(F.coalesce(F.col("_done"), F.lit(False)), "cached").otherwise("todo")
                      .alias("status"), F.coalesce(F.col("n_attempts"), F.lit(0)).cast("long").alias("n_attempts"))


def benchmark_report(latest: DataFrame, compared: DataFrame) -> DataFrame:
    """Per method: structures done, failures, mean ratios to the baseline and total wall time."""
    j = latest.select(*KEY, "failed", "wall_s").join(
        compared.select(*KEY, "time_ratio", "scf_ratio", "steps_ratio"), KEY)
    return j.groupBy("method").agg(
        F.count(F.lit(1)).alias("n_structures"),
        F.count_if("failed").alias("n_failed"),
        F.avg("time_ratio").alias("mean_time_ratio"),
        F.avg("scf_ratio").alias("mean_scf_ratio"),
        F.avg("steps_ratio").alias("mean_steps_ratio"),
        F.sum(F.when(~F.col("failed"), F.col("wall_s"))).alias("total_wall_s"))


# SQL (DuckDB dialect, input tables as views) stating the same results
# independently of the DataFrame code, for tests.
LATEST_SQL_CTE = """
WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY system, sample, method ORDER BY finished_at DESC, result_id DESC) AS rn,
         count(*) OVER (PARTITION BY system, sample, method) AS n_reports
  FROM sweep_results
), kept AS (
  SELECT *, (error IS NOT NULL OR energy IS NULL OR isnan(energy)) AS failed FROM ranked WHERE rn = 1
), latest AS (
  SELECT system, sample, method, result_id, run_id, n_atoms,
         CASE WHEN failed THEN NULL ELSE energy END AS energy,
         CASE WHEN failed THEN NULL ELSE n_steps END AS n_steps,
         CASE WHEN failed THEN NULL ELSE n_scf END AS n_scf,
         CASE WHEN failed OR isnan(wall_s) THEN NULL ELSE wall_s END AS wall_s,
         failed, n_reports
  FROM kept
), base AS (
  SELECT system, sample, energy AS b_energy, n_steps AS b_n_steps, n_scf AS b_n_scf, wall_s AS b_wall_s,
         failed AS b_failed
  FROM latest WHERE method = 'file+bfgs'
), compared AS (
  SELECT l.system, l.sample, l.method, l.n_atoms,
         CASE WHEN NOT l.failed AND NOT coalesce(b.b_failed, true) AND b.b_wall_s <> 0
              THEN l.wall_s / b.b_wall_s END AS time_ratio,
         CASE WHEN NOT l.failed AND NOT coalesce(b.b_failed, true) AND b.b_n_steps <> 0
              THEN l.n_steps::DOUBLE / b.b_n_steps END AS steps_ratio,
         CASE WHEN NOT l.failed AND NOT coalesce(b.b_failed, true) AND b.b_n_scf <> 0
              THEN l.n_scf::DOUBLE / b.b_n_scf END AS scf_ratio,
         CASE WHEN NOT l.failed AND NOT coalesce(b.b_failed, true)
              THEN l.n_scf::BIGINT - b.b_n_scf::BIGINT END AS scf_diff,
         l.energy, l.failed, b.b_energy, b.b_failed
  FROM latest l LEFT JOIN base b USING (system, sample)
)
"""

LATEST_SWEEP_RESULTS_SQL = LATEST_SQL_CTE + "SELECT * FROM latest"

COMPARE_TO_BASELINE_SQL = LATEST_SQL_CTE + """
SELECT system, sample, method, n_atoms, time_ratio, steps_ratio, scf_ratio, scf_diff FROM compared"""

METHOD_ENERGY_AGREEMENT_SQL = LATEST_SQL_CTE + """
SELECT system, sample, method,
       CASE WHEN NOT failed AND NOT coalesce(b_failed, true) THEN energy - b_energy END AS d_energy,
       CASE WHEN NOT failed AND NOT coalesce(b_failed, true) AND n_atoms <> 0
            THEN (energy - b_energy) / n_atoms END AS d_energy_per_atom
FROM compared WHERE method <> 'file+bfgs'"""

SWEEP_STATS_SQL = LATEST_SQL_CTE + """
, j AS (
  SELECT l.n_atoms, l.method, l.wall_s, l.n_steps::DOUBLE AS n_steps, l.n_scf::DOUBLE AS n_scf,
         c.time_ratio, c.steps_ratio, c.scf_ratio
  FROM latest l JOIN compared c USING (system, sample, method)
), long AS (
  SELECT n_atoms, method, 'wall_s' AS metric, wall_s AS value FROM j
  UNION ALL SELECT n_atoms, method, 'n_steps', n_steps FROM j
  UNION ALL SELECT n_atoms, method, 'n_scf', n_scf FROM j
  UNION ALL SELECT n_atoms, method, 'time_ratio', time_ratio FROM j
  UNION ALL SELECT n_atoms, method, 'steps_ratio', steps_ratio FROM j
  UNION ALL SELECT n_atoms, method, 'scf_ratio', scf_ratio FROM j
)
SELECT n_atoms, method, metric, count(value) AS n, avg(value) AS mean, min(value) AS min, max(value) AS max
FROM long GROUP BY n_atoms, method, metric"""

BEST_METHOD_SQL = LATEST_SQL_CTE + """
, totals AS (
  SELECT system, method, sum(CASE WHEN NOT failed THEN wall_s END) AS total FROM latest GROUP BY system, method
)
SELECT system, method, total FROM totals t
WHERE total = (SELECT min(total) FROM totals u WHERE u.system = t.system)"""

SWEEP_BENCHMARK_REPORT_SQL = LATEST_SQL_CTE + """
SELECT l.method, count(*) AS n_structures, count(*) FILTER (WHERE l.failed) AS n_failed,
       avg(c.time_ratio) AS mean_time_ratio, avg(c.scf_ratio) AS mean_scf_ratio,
       avg(c.steps_ratio) AS mean_steps_ratio, sum(CASE WHEN NOT l.failed THEN l.wall_s END) AS total_wall_s
FROM latest l JOIN compared c USING (system, sample, method)
GROUP BY l.method"""

PENDING_WORK_SQL = """
WITH tasks AS (
  SELECT s.system, s.sample, m.method
  FROM (SELECT DISTINCT system, sample FROM sweep_results) s CROSS JOIN (SELECT DISTINCT method FROM sweep_results) m
), att AS (
  SELECT system, sample, method, count(*) AS n_attempts,
         bool_or(NOT (error IS NOT NULL OR energy IS NULL OR isnan(energy))) AS done
  FROM sweep_results GROUP BY system, sample, method
)
SELECT t.system, t.sample, t.method, CASE WHEN coalesce(a.done, false) THEN 'cached' ELSE 'todo' END AS status,
       coalesce(a.n_attempts, 0) AS n_attempts
FROM tasks t LEFT JOIN att a USING (system, sample, method)"""

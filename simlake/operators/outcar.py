"""Jobs over OUTCAR files: result blocks (DFT and machine-learned), SCF iterations,
timings, run properties and the DFT/ML origin of the latest result.

A result block opens at each 'FORCE on cell' line. Blocks are found with one running
window per run, then each block is reduced by one aggregation that gathers only the
lines it needs (stress, lattice rows, the atom table, energies); positional rules
such as "the rows between the two rules after POSITION" are applied to the gathered
arrays.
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


# kilobar to eV/Å^3 with the sign of a stress (1 GPa = 1/160.21766 eV/Å^3).
KBAR_TO_EV_A3 = -0.1 / 160.21766

# Labels of machine-learned result lines and the DFT wording that replaces each,
# applied in this order.
ML_LABELS = [
    (r"^\s+ML\s+energy\s+without\s+entropy", "  energy  without entropy"),
    (r"^\s+free\s+energy\s+ML\s+TOTEN", "  free  energy   TOTEN"),
    (r"ML\s+energy\(sigma->0\)", "   energy(sigma->0)"),
    (r"TOTAL-FORCE\s+\(eV/Angst\)\s+\(ML\)", "TOTAL-FORCE (eV/Angst)"),
    (r"^\s+ML\s+FREE\s+ENERGIE\s+OF\s+THE\s+ION-ELECTRON\s+SYSTEM\s+\(eV\)",
     "  ML FREE ENERGIE OF THE ION-ELECTRON SYSTEM (eV)"),
    (r"ML\s+FORCE\s+on\s+cell", "   FORCE on cell"),
]

_ITERATION = r"Iteration\s+(\d+)\s*\(\s*(\d+)\s*\)"
_IONIC = r"Ionic step\s+(\d+)"
_TOTEN = rf"TOTEN\s*=\s*({T.NUM})"
_SIGMA0 = rf"energy\(sigma->0\)\s*=\s*({T.NUM})"
_DE = rf"total energy-change \(2\. order\)\s*:\s*({T.NUM})\s*\(\s*({T.NUM})\s*\)"


def outcar_lines(lines: DataFrame) -> DataFrame:
    return complete_lines(lines, "outcar").select("run_id", "line_no", "line")


def stress_voigt(six: F.Column) -> F.Column:
    """Six kB values in file order XX YY ZZ XY YZ ZX to eV/Å^3 as xx yy zz yz xz xy."""
    return F.when(F.size(six) == 6, F.transform(
        F.array(six[0], six[1], six[2], six[4], six[5], six[3]), lambda x: x * F.lit(KBAR_TO_EV_A3)))


def _first_after_fe(arr: F.Column) -> F.Column:
    """Value of the first (line, value) entry below the block's FREE ENERGIE line."""
    return F.array_min(F.filter(arr, lambda r: r["n"] > F.col("fe")))["v"]


def _all_rows_full(arr: F.Column, n: int) -> F.Column:
    """True when every row has exactly n non-NULL numbers."""
    return F.coalesce(F.forall(arr, lambda v: (F.size(v) == n) & F.forall(v, lambda x: x.isNotNull())),
                      F.lit(False))


def outcar_frames(lines: DataFrame) -> DataFrame:
    """Every DFT and ML result block of every OUTCAR with step, energies, stress,
    cell, positions and forces; ``complete`` is false when any part is missing."""
    o = outcar_lines(lines)
    trimmed = F.trim("line")
    is_fc = F.col("line").contains("FORCE on cell")
    keep = (is_fc | F.col("line").contains("Ionic step") | F.col("line").contains("Iteration")
            | F.col("line").contains("in kB") | F.col("line").contains("direct lattice vectors")
            | trimmed.startswith("POSITION") | trimmed.rlike(T.RULE) | trimmed.rlike(T.ONLY_NUMBERS)
            | F.col("line").contains("FREE ENERGIE") | F.col("line").contains("TOTEN")
            | F.col("line").contains("energy(sigma->0)"))
    o = o.filter(keep).withColumn("_fc", is_fc)
    o = o.withColumn("_ml", F.col("_fc") & (F.locate("ML", "line") > 0)
                     & (F.locate("ML", "line") < F.locate("FORCE", "line")))
    o = o.select("*",
                 F.sum(F.col("_fc").cast("int")).over(_upto()).alias("blk"),
                 F.sum(F.col("_ml").cast("int")).over(_upto()).alias("_mlk"),
                 F.last(T.extract_int("line", _IONIC, 1), ignorenulls=True).over(_upto()).alias("_ionic"),
                 F.last(T.extract_int("line", _ITERATION, 1), ignorenulls=True).over(_upto()).alias("_iter"))
    o = o.filter(F.col("blk") > 0)
    ln = F.col("line_no")
    g = o.groupBy("run_id", "blk").agg(
        F.min(F.when(F.col("_fc"), ln)).alias("fc_line"),
        F.max(F.when(F.col("_fc"), F.col("_ml"))).alias("is_ml"),
        F.max(F.when(F.col("_fc"), F.col("_mlk"))).alias("ml_step"),
        F.max(F.when(F.col("_fc"), F.coalesce("_ionic", "_iter"))).alias("dft_step"),
        F.min_by(T.numbers_after("line", "in kB"),
                 F.when(F.col("line").contains("in kB"), ln)).alias("kb"),
        F.min(F.when(F.col("line").contains("direct lattice vectors"), ln)).alias("dlv"),
        F.min(F.when(trimmed.startswith("POSITION"), ln)).alias("pos"),
        F.min(F.when(F.col("line").contains("FREE ENERGIE"), ln)).alias("fe"),
        F.collect_list(F.when(trimmed.rlike(T.RULE), ln)).alias("rules"),
        F.collect_list(F.when(trimmed.rlike(T.ONLY_NUMBERS), F.struct(ln.alias("n"), T.numbers("line").alias("v"))))
        .alias("rows"),
        F.collect_list(F.when(F.col("line").rlike(_TOTEN), F.struct(ln.alias("n"), T.extract_double("line", _TOTEN).alias("v"))))
        .alias("totens"),
        F.collect_list(F.when(F.col("line").rlike(_SIGMA0), F.struct(ln.alias("n"), T.extract_double("line", _SIGMA0).alias("v"))))
        .alias("sigmas"),
    )
    r1 = F.array_min(F.filter("rules", lambda r: r > F.col("pos")))
    g = g.withColumn("_r1", r1)
    g = g.withColumn("_r2", F.array_min(F.filter("rules", lambda r: r > F.col("_r1"))))
    rows = F.array_sort("rows")
    cell_rows = F.filter(rows, lambda r: (r["n"] > F.col("dlv")) & (r["n"] <= F.col("dlv") + 3))
    atom_rows = F.filter(rows, lambda r: (r["n"] > F.col("_r1")) & (r["n"] < F.coalesce(F.col("_r2"), F.lit(1 << 30))))
    g = g.withColumn("_cell", F.transform(cell_rows, lambda r: F.slice(r["v"], 1, 3)))
    g = g.withColumn("_atoms", F.transform(atom_rows, lambda r: r["v"]))
    g = g.select(
        "run_id", "fc_line",
        F.when(F.col("is_ml"), "ml").otherwise("dft").alias("origin"),
        F.when(F.col("is_ml"), F.col("ml_step")).otherwise(F.col("dft_step")).cast("int").alias("step"),
        _first_after_fe(F.col("totens")).alias("free_energy"),
        _first_after_fe(F.col("sigmas")).alias("energy"),
        stress_voigt(F.col("kb")).alias("stress"),
        "_cell", "_atoms", "_r1", "_r2", "dlv",
    )
    g = g.withColumn("cell", F.when(F.size("_cell") > 0, F.col("_cell")))
    g = g.withColumn("positions", F.transform("_atoms", lambda v: F.slice(v, 1, 3)))
    g = g.withColumn("forces", F.transform("_atoms", lambda v: F.slice(v, 4, 3)))
    complete = (F.col("step").isNotNull() & F.col("free_energy").isNotNull() & F.col("energy").isNotNull()
                & F.coalesce(F.forall("stress", lambda x: x.isNotNull()), F.lit(False))
                & (F.size("_cell") == 3) & _all_rows_full(F.col("_cell"), 3)
                & F.col("_r2").isNotNull() & (F.size("_atoms") > 0)
                # every line of the table must have been readable
                & (F.size("_atoms") == F.col("_r2") - F.col("_r1") - 1) & _all_rows_full(F.col("_atoms"), 6))
    g = g.withColumn("complete", complete)
    block = F.row_number().over(Window.partitionBy("run_id", "step").orderBy("fc_line"))
    return g.select("run_id", "step", block.cast("int").alias("block"), "origin", "free_energy", "energy",
                    "stress", "cell", "positions", "forces", "complete", "fc_line")


def outcar_scf_iterations(lines: DataFrame) -> DataFrame:
    """Rows of scf_iterations from OUTCAR 'Iteration i( j)' lines with the energy change
    and TOTEN printed before the next Iteration line."""
    o = outcar_lines(lines)
    is_it = F.col("line").rlike(_ITERATION)
    o = o.filter(is_it | F.col("line").rlike(_DE) | F.col("line").rlike(_TOTEN)).withColumn("_it", is_it)
    o = o.withColumn("_g", F.sum(F.col("_it").cast("int")).over(_upto())).filter(F.col("_g") > 0)
    ln = F.col("line_no")
    de_line = F.when(F.col("line").rlike(_DE), ln)
    g = o.groupBy("run_id", "_g").agg(
        F.min(F.when(F.col("_it"), ln)).alias("line_no"),
        F.min_by(T.extract_int("line", _ITERATION, 1), F.when(F.col("_it"), ln)).alias("step"),
        F.min_by(T.extract_int("line", _ITERATION, 2), F.when(F.col("_it"), ln)).alias("iteration"),
        F.min_by(T.extract_double("line", _TOTEN), F.when(F.col("line").rlike(_TOTEN), ln)).alias("energy"),
        F.min_by(T.extract_double("line", _DE, 1), de_line).alias("d_energy"),
        F.min_by(T.extract_double("line", _DE, 2), de_line).alias("d_eps"),
    )
    return g.select("run_id", F.lit("outcar").alias("source"), F.col("line_no").cast("int").alias("line_no"),
                    "step", "iteration", "energy", "d_energy", "d_eps")


def scf_per_step(scf_outcar: DataFrame) -> DataFrame:
    """SCF count of each OUTCAR step (the iteration number on its last Iteration line)
    and the run's step count (the largest printed step)."""
    g = (scf_outcar.groupBy("run_id", "step")
         .agg(F.max_by("iteration", "line_no").alias("n_scf")))
    return g.withColumn("n_steps", F.max("step").over(Window.partitionBy("run_id")))


def run_timings(lines: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Real and CPU time of every LOOP+ line, with the run's total CPU and elapsed time."""
    loop = rf"LOOP\+:\s*cpu time\s*({T.NUM})\s*:\s*real time\s*({T.NUM})"
    cpu = rf"Total CPU time used \(sec\):\s*({T.NUM})"
    wall = rf"Elapsed time \(sec\):\s*({T.NUM})"
    o = outcar_lines(lines)
    if runs is None:
        runs = lines.filter(F.col("kind") == "outcar").select("run_id").distinct()
    o = o.filter(F.col("line").rlike(loop) | F.col("line").rlike(cpu) | F.col("line").rlike(wall))
    totals = o.groupBy("run_id").agg(
        F.max_by(T.extract_double("line", cpu), F.when(F.col("line").rlike(cpu), F.col("line_no"))).alias("cpu_s"),
        F.max_by(T.extract_double("line", wall), F.when(F.col("line").rlike(wall), F.col("line_no"))).alias("wall_s"))
    loops = (o.filter(F.col("line").rlike(loop))
             .select("run_id",
                     F.row_number().over(_run()).cast("int").alias("loop_no"),
                     T.extract_double("line", loop, 2).alias("loop_s"),
                     T.extract_double("line", loop, 1).alias("loop_cpu_s")))
    no_loops = (runs.join(loops.select("run_id").distinct(), "run_id", "left_anti")
                .select("run_id", F.lit(0).alias("loop_no"), F.lit(None).cast("double").alias("loop_s"),
                        F.lit(None).cast("double").alias("loop_cpu_s")))
    return (loops.unionByName(no_loops).join(totals, "run_id", "left")
            .select("run_id", "loop_no", "loop_s", "loop_cpu_s", "cpu_s", "wall_s"))


def core_scaling(lines: DataFrame, properties: DataFrame) -> DataFrame:
    """Time per SCF iteration by major program version, atom count and number of cores.

    A loop counts with the iterations printed since the loop before it; loops without any
    (ML steps) or without a readable time don't count, nor do runs whose version, size or
    cores are unknown. ``s_per_scf`` is a ratio of sums, so long loops weigh more.
    """
    cores = r"running on\s+(\d+)\s+total cores"
    line = F.col("line")
    o = outcar_lines(lines).filter(line.contains("LOOP+:") | line.contains("Iteration") | line.contains("total cores"))
    o = o.withColumn("_scf", F.sum(line.rlike(_ITERATION).cast("long")).over(_upto()))
    used = o.groupBy("run_id").agg(F.max_by(T.extract_int("line", cores), F.when(line.rlike(cores), F.col("line_no"))).alias("cores"))
    loops = o.filter(line.contains("LOOP+:")).select(
        "run_id", (F.col("_scf") - F.lag("_scf", 1, 0).over(_run())).alias("n_scf"), T.extract_double("line", rf"real time\s*({T.NUM})").alias("loop_s"))
    per_run = (loops.filter("n_scf > 0 AND loop_s IS NOT NULL").groupBy("run_id")
               .agg(F.count("*").alias("n_loops"), F.sum("n_scf").alias("n_scf"), F.sum("loop_s").alias("loop_s")))
    known = per_run.join(used, "run_id").join(properties.select("run_id", "major", "n_atoms"), "run_id").dropna(subset=["major", "n_atoms", "cores"])
    return known.groupBy("major", "n_atoms", "cores").agg(
        F.count("*").alias("n_runs"), *[F.sum(c).alias(c) for c in ("n_loops", "n_scf", "loop_s")], (F.sum("loop_s") / F.sum("n_scf")).alias("s_per_scf"))


def run_properties(lines: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Version, major version, Fermi level, bands, ions and EDIFF of every run with an
    OUTCAR or stdout; the last matching line wins and OUTCAR wins over stdout."""
    fermi = rf"E-fermi\s*:\s*({T.NUM})"
    nbands = r"NBANDS=\s*(\d+)"
    nions = r"NIONS\s*=\s*(\d+)"
    ediff = rf"EDIFF  =\s*({T.NUM})"
    version = r"^vasp\.(\d+(?:\.\d+){0,2})"
    l = complete_lines(lines).filter(F.col("kind").isin("outcar", "stdout"))
    if runs is None:
        runs = lines.filter(F.col("kind").isin("outcar", "stdout")).select("run_id").distinct()
    trimmed = F.trim("line")
    l = l.filter(trimmed.startswith("vasp.") | F.col("line").contains("E-fermi") | F.col("line").contains("NBANDS=")
                 | F.col("line").contains("NIONS") | F.col("line").contains("EDIFF  ="))
    is_out = F.col("kind") == "outcar"
    # Order key: any OUTCAR line beats any stdout line; within a file the later line wins.
    rank = F.struct(is_out.cast("int"), F.col("line_no"))

    def last(value, pattern_col, outcar_only=True):
        cond = pattern_col & (is_out if outcar_only else F.lit(True))
        return F.max_by(value, F.when(cond & value.isNotNull(), rank))

    v = T.extract(trimmed, version, 1)
    g = l.groupBy("run_id").agg(
        last(v, trimmed.startswith("vasp."), outcar_only=False).alias("version"),
        last(T.extract_double("line", fermi), F.col("line").rlike(fermi)).alias("fermi"),
        last(T.extract_int("line", nbands), F.col("line").rlike(nbands)).alias("nbands"),
        last(T.extract_int("line", nions), F.col("line").rlike(nions)).alias("n_atoms"),
        last(T.extract_double("line", ediff), F.col("line").rlike(ediff)).alias("ediff"))
    g = runs.join(g, "run_id", "left")
    return g.select("run_id", "version", F.split("version", r"\.")[0].try_cast("int").alias("major"),
                    "fermi", "nbands", "n_atoms", "ediff")


def normalize_ml_lines(lines: DataFrame) -> DataFrame:
    """OUTCAR lines with ML result labels rewritten to the DFT wording, flagged is_ml."""
    o = outcar_lines(lines)
    is_ml = F.lit(False)
    out = F.col("line")
    for pattern, replacement in ML_LABELS:
        is_ml = is_ml | F.col("line").rlike(pattern)
        out = F.regexp_replace(out, pattern, replacement)
    return o.select("run_id", "line_no", out.alias("line"), is_ml.alias("is_ml"))


def mlff_flags(inputs: DataFrame) -> DataFrame:
    """Runs whose INCAR switches the machine-learned force field on (ML_LMLFF true)."""
    return (inputs.filter((F.col("layer") == "incar") & (F.col("key") == "ml_lmlff"))
            .groupBy("run_id").agg(F.max(T.truthy("value")).alias("mlff_on")))


def result_origin(lines: DataFrame, inputs: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Whether each run's latest OUTCAR result is DFT or machine-learned."""
    o = outcar_lines(lines)
    if runs is None:
        runs = lines.filter(F.col("kind") == "outcar").select("run_id").distinct()
    e = (o.filter(F.col("line").contains("energy without entropy") | F.col("line").contains("energy  without entropy"))
         .groupBy("run_id").agg(F.max_by(F.ltrim("line").startswith("ML"), "line_no").alias("last_ml")))
    out = runs.join(e, "run_id", "left").join(mlff_flags(inputs), "run_id", "left")
    out = out.withColumn("mlff_on", F.coalesce("mlff_on", F.lit(False)))
    return out.select("run_id", "mlff_on", "last_ml",
                      (~(F.col("mlff_on") & F.coalesce(F.col("last_ml"), F.lit(False)))).alias("is_dft"))


# SQL (DuckDB dialect, input tables as views) stating the same results
# independently of the DataFrame code, for tests.
RUN_TIMINGS_SQL_CTE = CURRENT_LINES_SQL_CTE + r"""
, o AS (SELECT * FROM numbered WHERE kind = 'outcar' AND terminated)
, loops AS (
  SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY line_no)::INTEGER AS loop_no,
         TRY_CAST(regexp_extract(line, 'LOOP\+:\s*cpu time\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[EeDd][-+]?\d+)?)\s*:\s*real time\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[EeDd][-+]?\d+)?)', 2) AS DOUBLE) AS loop_s,
         TRY_CAST(regexp_extract(line, 'LOOP\+:\s*cpu time\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[EeDd][-+]?\d+)?)\s*:\s*real time\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[EeDd][-+]?\d+)?)', 1) AS DOUBLE) AS loop_cpu_s
  FROM o WHERE regexp_matches(line, 'LOOP\+:\s*cpu time\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[EeDd][-+]?\d+)?)\s*:\s*real time\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[EeDd][-+]?\d+)?)')
), totals AS (
  SELECT run_id,
    arg_max(TRY_CAST(regexp_extract(line, 'Total CPU time used \(sec\):\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[EeDd][-+]?\d+)?)', 1) AS DOUBLE), line_no)
      FILTER (WHERE regexp_matches(line, 'Total CPU time used \(sec\):\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[EeDd][-+]?\d+)?)')) AS cpu_s,
    arg_max(TRY_CAST(regexp_extract(line, 'Elapsed time \(sec\):\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[EeDd][-+]?\d+)?)', 1) AS DOUBLE), line_no)
      FILTER (WHERE regexp_matches(line, 'Elapsed time \(sec\):\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[EeDd][-+]?\d+)?)')) AS wall_s
  FROM o GROUP BY run_id
), runs AS (SELECT DISTINCT run_id FROM run_files WHERE kind = 'outcar')
, timings AS (
  SELECT r.run_id, coalesce(l.loop_no, 0) AS loop_no, l.loop_s, l.loop_cpu_s, t.cpu_s, t.wall_s
  FROM runs r LEFT JOIN loops l USING (run_id) LEFT JOIN totals t USING (run_id)
)
"""

RUN_TIMINGS_SQL = RUN_TIMINGS_SQL_CTE + "SELECT * FROM timings"

TIME_OVERHEAD_SQL = RUN_TIMINGS_SQL_CTE + """
SELECT run_id, count(*) FILTER (WHERE loop_no > 0)::INTEGER AS n_loops, sum(loop_s) AS loop_s,
       max(cpu_s) AS cpu_s, max(wall_s) AS wall_s, max(cpu_s) - sum(loop_s) AS cpu_overhead_s,
       max(wall_s) - max(cpu_s) AS turnaround_s
FROM timings GROUP BY run_id"""

RUN_PROPERTIES_SQL = CURRENT_LINES_SQL_CTE + r"""
, l AS (
  SELECT run_id, kind, line_no, line, kind = 'outcar' AS is_out FROM numbered
  WHERE terminated AND kind IN ('outcar', 'stdout')
), v AS (
  SELECT run_id, kind, line_no, is_out,
    CASE WHEN starts_with(trim(line), 'vasp.') AND regexp_matches(trim(line), '^vasp\.(\d+(?:\.\d+){0,2})')
         THEN regexp_extract(trim(line), '^vasp\.(\d+(?:\.\d+){0,2})', 1) END AS version,
    CASE WHEN is_out AND regexp_matches(line, 'E-fermi\s*:\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[EeDd][-+]?\d+)?)')
         THEN TRY_CAST(replace(replace(regexp_extract(line, 'E-fermi\s*:\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[EeDd][-+]?\d+)?)', 1), 'D', 'E'), 'd', 'E') AS DOUBLE) END AS fermi,
    CASE WHEN is_out AND regexp_matches(line, 'NBANDS=\s*(\d+)')
         THEN TRY_CAST(regexp_extract(line, 'NBANDS=\s*(\d+)', 1) AS INTEGER) END AS nbands,
    CASE WHEN is_out AND regexp_matches(line, 'NIONS\s*=\s*(\d+)')
         THEN TRY_CAST(regexp_extract(line, 'NIONS\s*=\s*(\d+)', 1) AS INTEGER) END AS n_atoms,
    CASE WHEN is_out AND regexp_matches(line, 'EDIFF  =\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[EeDd][-+]?\d+)?)')
         THEN TRY_CAST(replace(replace(regexp_extract(line, 'EDIFF  =\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[EeDd][-+]?\d+)?)', 1), 'D', 'E'), 'd', 'E') AS DOUBLE) END AS ediff
  FROM l
), g AS (
  SELECT run_id,
    arg_max(version, (is_out::INTEGER, line_no)) FILTER (WHERE version IS NOT NULL) AS version,
    arg_max(fermi, line_no) FILTER (WHERE fermi IS NOT NULL AND NOT isnan(fermi) AND NOT isinf(fermi)) AS fermi,
    arg_max(nbands, line_no) FILTER (WHERE nbands IS NOT NULL) AS nbands,
    arg_max(n_atoms, line_no) FILTER (WHERE n_atoms IS NOT NULL) AS n_atoms,
    arg_max(ediff, line_no) FILTER (WHERE ediff IS NOT NULL AND NOT isnan(ediff) AND NOT isinf(ediff)) AS ediff
  FROM v GROUP BY run_id
), runs AS (SELECT DISTINCT run_id FROM run_files WHERE kind IN ('outcar', 'stdout'))
SELECT r.run_id, g.version, TRY_CAST(split_part(g.version, '.', 1) AS INTEGER) AS major, g.fermi, g.nbands,
       g.n_atoms, g.ediff
FROM runs r LEFT JOIN g USING (run_id)"""

RESULT_ORIGIN_SQL = CURRENT_LINES_SQL_CTE + r"""
, l AS (SELECT * FROM numbered WHERE terminated)
, inc AS (
  SELECT run_id, line_no, regexp_replace(line, '[!#].*$', '') AS body FROM l WHERE kind = 'incar'
), kv AS (
  SELECT run_id, line_no, lower(trim(split_part(body, '=', 1))) AS key,
         trim(substr(body, instr(body, '=') + 1)) AS value
  FROM inc WHERE contains(body, '=')
), ml AS (
  SELECT run_id, upper(replace(trim(arg_max(value, line_no)), '.', '')) IN ('T', 'TRUE') AS mlff_on
  FROM kv WHERE key = 'ml_lmlff' GROUP BY run_id
), e AS (
  SELECT run_id, arg_max(starts_with(ltrim(line), 'ML'), line_no) AS last_ml
  FROM l WHERE kind = 'outcar' AND (contains(line, 'energy without entropy') OR contains(line, 'energy  without entropy'))
  GROUP BY run_id
), runs AS (SELECT DISTINCT run_id FROM run_files WHERE kind = 'outcar')
SELECT r.run_id, coalesce(ml.mlff_on, false) AS mlff_on, e.last_ml,
       NOT (coalesce(ml.mlff_on, false) AND coalesce(e.last_ml, false)) AS is_dft
FROM runs r LEFT JOIN ml USING (run_id) LEFT JOIN e USING (run_id)"""


def _sql_text(x: str) -> str:
    return "'" + x.replace("'", "''") + "'"


def _normalized_line_sql() -> str:
    expr = "line"
    for pattern, replacement in ML_LABELS:
        expr = f"regexp_replace({expr}, {_sql_text(pattern)}, {_sql_text(replacement)}, 'g')"
    return expr


NORMALIZE_ML_LINES_SQL = CURRENT_LINES_SQL_CTE + f"""
SELECT run_id, line_no, {_normalized_line_sql()} AS line,
       ({" OR ".join(f"regexp_matches(line, {_sql_text(p)})" for p, _ in ML_LABELS)}) AS is_ml
FROM numbered WHERE kind = 'outcar' AND terminated"""

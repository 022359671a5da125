"""Ready-to-run jobs: each takes a SparkSession and the folder that holds the input
tables (one ``<name>.parquet`` per table) and returns the job's result DataFrame.

Jobs that keep tables (stores, checkpoints) write them under the cluster's shared
``spark.checkpoint.dir`` (see :mod:`simlake.io`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simlake.io import materialize, read_table, store_path, stream_source, stream_store
from simlake.operators import exports, magnetism, outcar, quality, reconcile, scoring, stdout, structures, sweeps, telemetry, trajectories
from simlake.plans.archive import Archive, write_archive, write_table
from simlake.sinks import append_new
from simlake.sources import archive as src
from simlake.sources import extxyz
from simlake.streaming import live, runner


def _archive(spark: SparkSession, root: str) -> Archive:
    return Archive(read_table(spark, root, "run_files"))


def _keep_rejects(spark: SparkSession, root: str, job: str, found: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Store the rejects of a job's (rows, rejects) and return the rows."""
    rows, rejects = found
    write_table(spark, rejects, f"{store_path(spark, job, root)}/rejects", by_run=False)
    return rows


# ---------------------------------------------------------------- archive: files and lines

def run_file_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Per (run_id, kind): copies, the current copy's id, size, date, readability and line count."""
    return src.run_file_catalog(read_table(spark, root, "run_files"))


def ingest_run_archive(spark: SparkSession, root: str) -> DataFrame:
    """Store numbered lines (partitioned by run bucket) and unreadable-file rejects."""
    lines, rejects = src.ingest_run_archive(read_table(spark, root, "run_files"))
    store = store_path(spark, "ingest_run_archive", root)
    write_table(spark, rejects, f"{store}/rejects")
    return write_table(spark, lines, f"{store}/lines", by_kind=True)


# ---------------------------------------------------------------- archive: extraction

def stdout_energies(spark: SparkSession, root: str) -> DataFrame:
    """Free energy and zero-smearing energy of every step printed in stdout, with the change from the previous step."""
    return stdout.stdout_energies(_archive(spark, root).lines)


def stdout_forces(spark: SparkSession, root: str) -> DataFrame:
    """Every row of every stdout force block, tied to the step of the next energy line."""
    return stdout.stdout_forces(_archive(spark, root).lines)


def outcar_frames(spark: SparkSession, root: str) -> DataFrame:
    """Every DFT and ML result block of every OUTCAR: step, energies, stress, cell, positions, forces."""
    return _archive(spark, root).outcar_frames.drop("fc_line")


def xml_frames(spark: SparkSession, root: str) -> DataFrame:
    """Frames of every closed calculation element of vasprun files, also in files cut short."""
    return _archive(spark, root).xml


def run_properties(spark: SparkSession, root: str) -> DataFrame:
    """Program version, Fermi level, band and ion counts and EDIFF of every run."""
    return _archive(spark, root).properties


def scf_iterations(spark: SparkSession, root: str) -> DataFrame:
    """One row per SCF iteration printed in stdout ('DAV:') and OUTCAR ('Iteration i(j)')."""
    a = _archive(spark, root)
    return stdout.stdout_scf_iterations(a.lines).unionByName(a.scf_outcar)


def run_timings(spark: SparkSession, root: str) -> DataFrame:
    """Real and CPU time of every OUTCAR step loop, with the run's total CPU and elapsed time."""
    return _archive(spark, root).timings


def read_structures(spark: SparkSession, root: str) -> DataFrame:
    """The structure of every archived POSCAR, atoms in file order."""
    return _keep_rejects(spark, root, "read_structures", _archive(spark, root).structures_and_rejects)


def read_run_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Settings from INCAR and KPOINTS and the atom permutation from sort files."""
    return _archive(spark, root).inputs


def normalize_ml_lines(spark: SparkSession, root: str) -> DataFrame:
    """OUTCAR lines with ML result labels rewritten to the DFT wording, flagged is_ml."""
    return outcar.normalize_ml_lines(_archive(spark, root).lines)


def result_origin(spark: SparkSession, root: str) -> DataFrame:
    """Whether each run's latest OUTCAR result comes from DFT or from the ML force field."""
    a = _archive(spark, root)
    return outcar.result_origin(a.lines, a.inputs, a.runs_with("outcar"))


# ---------------------------------------------------------------- archive: reconciliation

def reconcile_step_results(spark: SparkSession, root: str) -> DataFrame:
    """Best result of every step: XML, else OUTCAR, else stdout; stress from XML or OUTCAR."""
    return _archive(spark, root).results


def final_results(spark: SparkSession, root: str) -> DataFrame:
    """The reconciled result with the largest step of every run."""
    return _archive(spark, root).final


def archive_final_results(spark: SparkSession, root: str) -> DataFrame:
    """Whole archive job: store lines, rejects, reconciled and final results."""
    t = write_archive(spark, read_table(spark, root, "run_files"), store_path(spark, "archive", root))
    return reconcile.archive_final_results(t["final"])


def restore_atom_order(spark: SparkSession, root: str) -> DataFrame:
    """Reconciled forces put back into the user's atom order."""
    a = _archive(spark, root)
    return reconcile.restore_atom_order(a.results, a.sorts)


def force_stats(spark: SparkSession, root: str) -> DataFrame:
    """Largest force component and norm, net force and largest stress component of every step."""
    return _archive(spark, root).force_stats


def first_converged_step(spark: SparkSession, root: str) -> DataFrame:
    """First step within the force threshold and the SCF iterations spent to reach it."""
    a = _archive(spark, root)
    return reconcile.first_converged_step(a.force_stats, a.scf_steps)


def compare_frames(spark: SparkSession, root: str) -> DataFrame:
    """Energy, force and stress error of ML frames against DFT frames of the same step."""
    return reconcile.compare_frames(_archive(spark, root).outcar_frames)


def ml_frame_counts(spark: SparkSession, root: str) -> DataFrame:
    """DFT and ML blocks per OUTCAR and reconciled steps by origin."""
    a = _archive(spark, root)
    return reconcile.ml_frame_counts(a.lines, a.outcar_frames, a.results, a.runs_with("outcar"))


# ---------------------------------------------------------------- archive: trajectories

def read_extxyz(spark: SparkSession, root: str) -> DataFrame:
    """Frames of every trajectory file: cell, atoms, energy and forces."""
    return _keep_rejects(spark, root, "read_extxyz", extxyz.read_extxyz(read_table(spark, root, "xyz_files")))


def magnetic_moments(spark: SparkSession, root: str) -> DataFrame:
    """Total and per-atom magnetic moments and dipole of every step of spin-polarised runs."""
    return magnetism.magnetic_moments(read_table(spark, root, "spin_outcars"))


def _stored_trajectories(spark: SparkSession, a: Archive, root: str, job: str) -> DataFrame:
    return write_table(spark, a.trajectories, f"{store_path(spark, job, root)}/trajectories")


def run_trajectories(spark: SparkSession, root: str) -> DataFrame:
    """Store every run's trajectory: structure, energies and forces of each recovered step."""
    return _stored_trajectories(spark, _archive(spark, root), root, "run_trajectories")


def restart_plan(spark: SparkSession, root: str, fmax: float = trajectories.CONVERGED_FORCE) -> DataFrame:
    """Whether each run is done, failed or can be restarted, and from which structure.

    A POSCAR text for every run to restart is stored beside the plan, atoms grouped by species.
    """
    a = _archive(spark, root)
    store = store_path(spark, "restart_plan", root, fmax)
    steps = write_table(spark, a.trajectories, f"{store}/trajectories")
    plan = trajectories.restart_plan(a.run_files, reconcile.force_stats(steps.withColumn("stress", F.lit(None).cast("array<double>"))), a.sessions,
                                     steps, a.structures_and_rejects[0], a.sorts, fmax)
    plan = write_table(spark, plan, f"{store}/plan")
    texts, rejects = exports.structure_texts(plan.where("action = 'restart' and positions is not null"))
    write_table(spark, texts, f"{store}/inputs")
    write_table(spark, rejects, f"{store}/rejects", by_run=False)
    return plan


def trajectory_end_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each driver's newest trajectory file ends as the run's own output does."""
    files = read_table(spark, root, "xyz_files")
    steps = _stored_trajectories(spark, _archive(spark, root), root, "trajectory_end_check")
    return trajectories.trajectory_end_check(files, extxyz.read_extxyz(files)[0], steps)


def ml_force_errors(spark: SparkSession, root: str) -> DataFrame:
    """Error of the ML force field's forces against DFT for each element."""
    a = _archive(spark, root)
    return trajectories.ml_force_errors(a.outcar_frames, a.structures_and_rejects[0])


# ---------------------------------------------------------------- archive: SCF, sessions, cost

def scf_per_step(spark: SparkSession, root: str) -> DataFrame:
    """SCF count of every OUTCAR step (its last iteration number) and the run's step count."""
    return _archive(spark, root).scf_steps


def segment_scf_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Stdout SCF iterations split into cycles, one per electronic minimisation."""
    return stdout.segment_scf_cycles(_archive(spark, root).lines)


def cumulative_scf(spark: SparkSession, root: str) -> DataFrame:
    """Running SCF cost of every run by electronic call, from (0, 0)."""
    return stdout.cumulative_scf(stdout.segment_scf_cycles(_archive(spark, root).lines))


def sessionize_log(spark: SparkSession, root: str) -> DataFrame:
    """Process sessions of every appended stdout log and how each ended."""
    return _archive(spark, root).sessions


def drop_shutdown_steps(spark: SparkSession, root: str) -> DataFrame:
    """Per-step stdout results without the dummy step a clean stop appends."""
    return stdout.drop_shutdown_steps(_archive(spark, root).lines)


def scf_converged(spark: SparkSession, root: str) -> DataFrame:
    """Whether each OUTCAR step's last energy changes are within the run's EDIFF."""
    a = _archive(spark, root)
    return quality.scf_converged(a.scf_outcar, a.properties)


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Final energy, steps, SCF iterations, times, sessions and outcome of every run."""
    return _archive(spark, root).summary()


def time_overhead(spark: SparkSession, root: str) -> DataFrame:
    """Each run's time split into step loops, CPU overhead and turnaround."""
    return quality.time_overhead(_archive(spark, root).timings)


def core_scaling(spark: SparkSession, root: str) -> DataFrame:
    """Time per SCF iteration by program version, atom count and number of cores."""
    a = _archive(spark, root)
    return outcar.core_scaling(a.lines, a.properties)


# ---------------------------------------------------------------- archive: quality and settings

def audit_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Which of each run's outputs is usable and how many steps each source lags."""
    return _archive(spark, root).audit


def grade_runs(spark: SparkSession, root: str) -> DataFrame:
    """Four-level compatibility grade and lattice grade of every run."""
    return quality.grade_runs(_archive(spark, root).audit)


def run_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    """Nightly check: store rejects and the audit, then grade and flag every run."""
    a = _archive(spark, root)
    store = store_path(spark, "run_quality_audit", root)
    rejects = write_table(spark, a.rejects(), f"{store}/rejects")
    audit = write_table(spark, a.audit, f"{store}/audit")
    return quality.run_quality_audit(a.run_files, quality.grade_runs(audit), audit, rejects)


def reject_report(spark: SparkSession, root: str) -> DataFrame:
    """Reject rows of the archive jobs counted by kind and reason."""
    return quality.reject_report(_archive(spark, root).rejects())


def merge_params(spark: SparkSession, root: str) -> DataFrame:
    """Effective settings of every run from layered sources, with the winning layer."""
    return quality.merge_params(_archive(spark, root).layers)


def validate_params(spark: SparkSession, root: str) -> DataFrame:
    """Settings violations of every run, as warnings or errors."""
    return quality.validate_params(_archive(spark, root).layers)


# ---------------------------------------------------------------- sweeps

def _latest(spark: SparkSession, root: str) -> DataFrame:
    return sweeps.latest_sweep_results(read_table(spark, root, "sweep_results"))


def latest_sweep_results(spark: SparkSession, root: str) -> DataFrame:
    """One current result per (system, sample, method) of the sweep log."""
    return _latest(spark, root).drop("error")


def compare_to_baseline(spark: SparkSession, root: str, baseline: str = sweeps.BASELINE) -> DataFrame:
    """Time, step and SCF ratios of every method against the baseline method."""
    return sweeps.compare_to_baseline(_latest(spark, root), baseline)


def method_energy_agreement(spark: SparkSession, root: str, baseline: str = sweeps.BASELINE) -> DataFrame:
    """Energy difference of every method from the baseline method on the same structure."""
    return sweeps.method_energy_agreement(_latest(spark, root), baseline)


def sweep_stats(spark: SparkSession, root: str, baseline: str = sweeps.BASELINE) -> DataFrame:
    """Count, mean, minimum and maximum of cost metrics by size and method."""
    latest = _latest(spark, root)
    return sweeps.sweep_stats(latest, sweeps.compare_to_baseline(latest, baseline))


def best_method(spark: SparkSession, root: str, metric: str = "wall_s") -> DataFrame:
    """Methods with the lowest total time or SCF count per system, ties kept."""
    return sweeps.best_method(_latest(spark, root), metric)


def union_results(spark: SparkSession, root: str) -> DataFrame:
    """Sweep attempts and archived run summaries stacked by column name."""
    return sweeps.union_results(read_table(spark, root, "sweep_results"), _archive(spark, root).summary())


def sweep_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every combination of the log's systems, sizes, samples and methods, with a stable key."""
    sweep = read_table(spark, root, "sweep_results")
    dimensions = ["system", "n_atoms", "sample", "method"]
    return sweeps.sweep_grid(*[sweep.select(d).distinct() for d in dimensions]).select("task_key", *dimensions)


def pending_work(spark: SparkSession, root: str) -> DataFrame:
    """Every sweep task marked cached or still to do."""
    return sweeps.pending_work(read_table(spark, root, "sweep_results"))


def append_results(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Append deduplicated sweep results whose key is not stored yet; return the store."""
    store = store or f"{store_path(spark, 'append_results', root)}/results"
    rows = _latest(spark, root).select(*sweeps.KEY, "result_id", "energy", "n_steps", "n_scf", "wall_s", "error")
    return append_new(spark, rows, store, sweeps.KEY, "method")


def sweep_benchmark_report(spark: SparkSession, root: str, baseline: str = sweeps.BASELINE) -> DataFrame:
    """Store the deduplicated results and the baseline comparison, then report per method."""
    store = store_path(spark, "sweep_benchmark_report", root)
    latest = write_table(spark, _latest(spark, root), f"{store}/latest", by_run=False)
    compared = write_table(spark, sweeps.compare_to_baseline(latest, baseline), f"{store}/compared", by_run=False)
    return sweeps.benchmark_report(latest, compared)


# ---------------------------------------------------------------- CPU captures and status reports

def cpu_samples(spark: SparkSession, root: str, names: list[str] | None = None,
                discard_pids: list[int] | None = None) -> DataFrame:
    """Per-process CPU readings of the chosen programs from every capture."""
    return _keep_rejects(spark, root, "cpu_samples", telemetry.cpu_readings(read_table(spark, root, "top_captures"), names, discard_pids))


def cpu_usage(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Mean and deviation of CPU per capture snapshot and program."""
    captures = read_table(spark, root, "top_captures")
    return telemetry.cpu_usage(captures, telemetry.cpu_readings(captures, names)[0], names)


def slice_time_ranges(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """CPU samples inside every labelled window, time restarted at its first sample."""
    samples = materialize(telemetry.cpu_readings(read_table(spark, root, "top_captures"), names)[0])
    return telemetry.slice_time_ranges(samples, read_table(spark, root, "capture_windows"))


def window_cpu_report(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """CPU load of every program in every labelled window."""
    windows = read_table(spark, root, "capture_windows")
    samples = materialize(telemetry.cpu_readings(read_table(spark, root, "top_captures"), names)[0])
    return telemetry.window_cpu_report(telemetry.slice_time_ranges(samples, windows), windows)


def parse_status_reports(spark: SparkSession, root: str) -> DataFrame:
    """Platform test reports as (platform, version, third-party flag, state) rows."""
    return _keep_rejects(spark, root, "parse_status_reports", telemetry.parse_status_reports(read_table(spark, root, "status_reports")))


def status_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Latest test state of every version and build flavour on every platform."""
    reports = read_table(spark, root, "status_reports")
    return telemetry.status_matrix(reports, telemetry.parse_status_reports(reports)[0])


# ---------------------------------------------------------------- structures

def _geo(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "geometries")


def to_fractional(spark: SparkSession, root: str) -> DataFrame:
    """Fractional coordinates of every structure with a usable cell, wrapped into [0, 1)."""
    return _keep_rejects(spark, root, "to_fractional", structures.to_fractional(_geo(spark, root)))


def species_order(spark: SparkSession, root: str) -> DataFrame:
    """Permutation grouping each structure's atoms by species, and its inverse."""
    return structures.species_order(_geo(spark, root))


def composition(spark: SparkSession, root: str) -> DataFrame:
    """Element counts and formula of every structure."""
    return structures.composition(_geo(spark, root))


def measure_geometry(spark: SparkSession, root: str) -> DataFrame:
    """Requested interatomic distances and cell lengths and angles."""
    return structures.measure_geometry(read_table(spark, root, "bond_probes"), _geo(spark, root))


def interpolate_images(spark: SparkSession, root: str) -> DataFrame:
    """Evenly spaced images between the two ends of every path."""
    return _keep_rejects(spark, root, "interpolate_images", structures.interpolate_images(read_table(spark, root, "image_pairs"), _geo(spark, root))).drop("pbc")


def augment_structures(spark: SparkSession, root: str, n: int = 5, stdev: float = 0.1,
                       scales: list[float] | None = None, scale_atoms: bool = True, seed: int = 0) -> DataFrame:
    """Rattled and strained copies of every structure."""
    return structures.augment_structures(_geo(spark, root), n, stdev, scales, scale_atoms, seed)


def detect_changes(spark: SparkSession, root: str,
                   cell_tolerance: float = structures.DEFAULT_CELL_TOLERANCE) -> DataFrame:
    """Along every series, what changed since the anchor and whether to reuse, recompute or reject."""
    return structures.detect_changes(_geo(spark, root), cell_tolerance)


def series_reuse_savings(spark: SparkSession, root: str) -> DataFrame:
    """Per series: rows by action, share reused and first invalid position."""
    return structures.series_reuse_savings(structures.detect_changes(_geo(spark, root)))


# ---------------------------------------------------------------- live logs and streams

def _live(spark: SparkSession, root: str, job: str, tables: list[str]) -> str:
    store = stream_store(spark, job, root, "log_lines", runner.LIVE_LAYOUT)
    runner.live_pipeline(spark, stream_source(spark, root, "log_lines"), store, tables)
    return store


def live_line_store(spark: SparkSession, root: str) -> DataFrame:
    """Land live lines in a deduplicated store that a restart resumes."""
    return runner.stored_lines(spark, _live(spark, root, "live_line_store", []))


def live_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of every live run, kept current from the stream."""
    return runner.live_table(spark, _live(spark, root, "live_sessions", ["sessions"]), "sessions")


def live_throughput(spark: SparkSession, root: str) -> DataFrame:
    """SCF iterations and ionic steps finished per host and hour, kept current from the stream."""
    return runner.live_throughput(spark, _live(spark, root, "live_throughput", [runner.THROUGHPUT]))


def live_scf_cycles(spark: SparkSession, root: str) -> DataFrame:
    """SCF cycles of every live run, kept current from the stream."""
    return runner.live_table(spark, _live(spark, root, "live_scf_cycles", ["cycles"]), "cycles")


def stream_steps(spark: SparkSession, root: str) -> DataFrame:
    """Ionic steps of every live run, closed by the position prompt, the exit line or a timeout."""
    return runner.live_table(spark, _live(spark, root, "stream_steps", ["steps"]), "steps")


def stream_latest_results(spark: SparkSession, root: str) -> DataFrame:
    """Latest complete step of every live run, kept current as lines arrive."""
    return runner.live_table(spark, _live(spark, root, "stream_latest_results", ["latest"]), "latest")


def stream_run_status(spark: SparkSession, root: str, nsw: int = live.DEFAULT_NSW,
                      idle_timeout_s: float = live.DEFAULT_IDLE_TIMEOUT_S) -> DataFrame:
    """Lifecycle events of live runs: started, restarted, step limit, finished, failed, stalled."""
    return runner.stream_run_status(spark, stream_source(spark, root, "log_lines"),
                                    stream_store(spark, "stream_run_status", root, "log_lines", nsw, idle_timeout_s),
                                    nsw, idle_timeout_s)


def stream_changed_structures(spark: SparkSession, root: str,
                              cell_tolerance: float = structures.DEFAULT_CELL_TOLERANCE) -> DataFrame:
    """Structures of a structure feed that differ from their series' anchor, or are invalid."""
    store = stream_store(spark, "stream_changed_structures", root, "geometries", cell_tolerance)
    return runner.stream_changed_structures(spark, stream_source(spark, root, "geometries"), store, cell_tolerance)


def incremental_archive_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Keep lines, results and final results current as run files land; report finals."""
    t = runner.incremental_archive(spark, stream_source(spark, root, "run_files"),
                                   stream_store(spark, "incremental_archive_ingest", root, "run_files"))
    return reconcile.archive_final_results(t["final"])


# ---------------------------------------------------------------- inputs for new calculations and scoring

def _task_structures(spark: SparkSession, root: str) -> DataFrame:
    """Structures of the geometry table as calculation tasks keyed '<series>/<seq>'."""
    g = _geo(spark, root)
    return g.select(F.concat_ws("/", "series_id", F.lpad(F.col("seq").cast("string"), 6, "0")).alias("run_id"),
                    "cell", "symbols", "positions")


def _default_settings(runs: DataFrame) -> DataFrame:
    merged = {**quality.DEFAULTS, **quality.MANDATORY}
    pairs = F.create_map(*[F.lit(x) for kv in sorted(merged.items()) for x in kv])
    return runs.select("run_id", F.explode(pairs).alias("key", "value"))


def export_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Input files for every archived run (its POSCAR and merged settings) and for every
    structure of the geometry table (default and mandatory settings)."""
    a = _archive(spark, root)
    tasks = _task_structures(spark, root)
    structs = a.structures_and_rejects[0].select("run_id", "cell", "symbols", "positions").unionByName(tasks)
    params = (quality.merge_params(a.layers).select("run_id", "key", "value")
              .unionByName(_default_settings(tasks.select("run_id"))))
    return exports.export_inputs(structs, params, f"{store_path(spark, 'export_inputs', root)}/inputs")[0]


def prepare_remote_inputs(spark: SparkSession, root: str) -> DataFrame:
    """The input files a remote driver needs to go on with every archived run: its merged
    settings, k-point mesh, species-ordered structure and atom permutation.

    Atoms are put into the user's order first. Settings violations and runs without a
    usable structure are stored beside the files; a violation doesn't hold a run back.
    """
    a = _archive(spark, root)
    store = store_path(spark, "prepare_remote_inputs", root)
    write_table(spark, quality.validate_params(a.layers), f"{store}/violations", by_run=False)
    atoms = a.structures_and_rejects[0].join(a.sorts.select("run_id", "resort"), "run_id", "left")
    symbols, positions = (reconcile.in_user_order(c)[0].alias(c) for c in ("symbols", "positions"))
    structs = materialize(atoms.select("run_id", "cell", symbols, positions))
    files, rejects = exports.export_inputs(
        structs, quality.merge_params(a.layers).select("run_id", "key", "value"), f"{store}/inputs")
    missing = a.run_files.select("run_id").distinct().join(structs, "run_id", "left_anti")
    write_table(spark, rejects.unionByName(missing.withColumn("reason", F.lit("no_structure"))),
                f"{store}/rejects", by_run=False)
    return files


def score_structures(spark: SparkSession, root: str, model_factory=scoring.pair_potential,
                     by: str | None = None) -> DataFrame:
    """Energies and forces of every structure from the user's model; errors as rows."""
    return scoring.score_structures(_geo(spark, root), model_factory, by)


def path_barriers(spark: SparkSession, root: str, model_factory=scoring.pair_potential) -> DataFrame:
    """Energy barrier of every path, from the user's model on its evenly spaced images."""
    images = structures.interpolate_images(read_table(spark, root, "image_pairs"), _geo(spark, root))[0]
    images = materialize(images.withColumn("structure_id", F.monotonically_increasing_id()))
    return scoring.path_barriers(images, scoring.score_structures(images, model_factory))


def scf_warm_start(spark: SparkSession, root: str) -> DataFrame:
    """SCF iterations of each run's first ionic step against its later steps."""
    return quality.scf_warm_start(_archive(spark, root).scf_steps)


def run_quality_trend(spark: SparkSession, root: str) -> DataFrame:
    """Runs per compatibility grade by the day of their latest file change."""
    a = _archive(spark, root)
    return quality.run_quality_trend(a.run_files, quality.grade_runs(a.audit))

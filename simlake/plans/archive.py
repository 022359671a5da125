"""The archive job: from raw run files to lines, frames, reconciled results and audits.

``Archive`` wires the operators together over one ``run_files`` DataFrame and builds
each derived table once per plan. The ``write_*`` functions store the tables the
nightly job keeps (lines, rejects, results, final results, audit) and read them back,
which cuts the lineage so a lost executor only recomputes from stored Parquet.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simlake.io import materialize
from simlake.operators import outcar, quality, reconcile, stdout, trajectories
from simlake.operators.xml import xml_frames
from simlake.sources import archive as src
from simlake.sources.inputs import read_run_inputs, read_structures, sort_arrays


class Archive:
    """Derived tables of a run-file archive, built lazily from ``run_files``."""

    def __init__(self, run_files: DataFrame, lines: DataFrame | None = None):
        self.run_files = run_files
        self._lines = lines

    @cached_property
    def files(self) -> DataFrame:
        return src.current_files(self.run_files)

    @cached_property
    def lines(self) -> DataFrame:
        return self._lines if self._lines is not None else src.split_lines(self.files)

    @cached_property
    def unreadable(self) -> DataFrame:
        return src.unreadable_rejects(self.files)

    @cached_property
    def inputs(self) -> DataFrame:
        return materialize(read_run_inputs(self.lines))

    @cached_property
    def structures_and_rejects(self) -> tuple[DataFrame, DataFrame]:
        return read_structures(self.lines, self.files)

    @cached_property
    def xml(self) -> DataFrame:
        return xml_frames(self.files)

    @cached_property
    def outcar_frames(self) -> DataFrame:
        return outcar.outcar_frames(self.lines)

    @cached_property
    def candidates(self) -> DataFrame:
        return materialize(reconcile.frame_candidates(self.lines, self.files, self.inputs))

    @cached_property
    def reconciled(self) -> tuple[DataFrame, DataFrame]:
        return reconcile.reconcile_step_results(self.candidates)

    @property
    def results(self) -> DataFrame:
        return self.reconciled[0]

    @cached_property
    def trajectories(self) -> DataFrame:
        """Reconciled steps with their structures, in the user's atom order."""
        candidates = reconcile.frame_candidates(self.lines, self.files, self.inputs, geometry=True)
        results = reconcile.reconcile_step_results(candidates)[0]
        return trajectories.run_trajectories(results, self.structures_and_rejects[0], self.sorts)

    @cached_property
    def final(self) -> DataFrame:
        return reconcile.final_results(self.results)

    @cached_property
    def scf_outcar(self) -> DataFrame:
        return outcar.outcar_scf_iterations(self.lines)

    @cached_property
    def scf_steps(self) -> DataFrame:
        return outcar.scf_per_step(self.scf_outcar)

    def runs_with(self, *kinds: str) -> DataFrame:
        return src.runs_with(self.run_files, *kinds)

    @cached_property
    def timings(self) -> DataFrame:
        return outcar.run_timings(self.lines, self.runs_with("outcar"))

    @cached_property
    def sessions(self) -> DataFrame:
        return stdout.sessionize_log(self.lines)

    @cached_property
    def properties(self) -> DataFrame:
        return outcar.run_properties(self.lines, self.runs_with("outcar", "stdout"))

    @cached_property
    def layers(self) -> DataFrame:
        return materialize(quality.settings_layers(self.run_files, self.files, self.inputs))

    @cached_property
    def audit(self) -> DataFrame:
        return quality.audit_outputs(self.run_files, self.files, self.lines, self.xml, self.candidates)

    @cached_property
    def force_stats(self) -> DataFrame:
        return reconcile.force_stats(self.results)

    @cached_property
    def sorts(self) -> DataFrame:
        return sort_arrays(self.inputs)

    def rejects(self) -> DataFrame:
        """All reject rows of the archive jobs: unreadable files, malformed POSCARs, steps
        without a complete frame."""
        return (self.unreadable.unionByName(self.structures_and_rejects[1])
                .unionByName(self.reconciled[1]))

    def summary(self) -> DataFrame:
        return quality.run_summary(self.lines, self.final, self.scf_steps, self.timings, self.sessions,
                                   self.runs_with("outcar"))


def run_bucket(buckets: int, col: str = "run_id") -> F.Column:
    """Hash bucket of run_id; stored per-run tables are written one bucket per task."""
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int").alias("run_bucket")


def write_table(spark: SparkSession, df: DataFrame, path: str, by_run: bool = True,
                by_kind: bool = False) -> DataFrame:
    """Overwrite the table at ``path`` and read it back.

    ``by_run`` partitions it by a hash bucket of run_id; ``by_kind`` first by file kind,
    so a job reading one kind of file lists and reads only that kind's folders.
    """
    w = df
    if by_run:
        parts = (["kind"] if by_kind else []) + ["run_bucket"]
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        w = df.withColumn("run_bucket", run_bucket(buckets)).repartition(buckets, "run_bucket")
        w.write.mode("overwrite").partitionBy(*parts).parquet(path)
        return spark.read.schema(w.schema).parquet(path).select(*df.columns)
    w.write.mode("overwrite").parquet(path)
    return spark.read.schema(w.schema).parquet(path).select(*df.columns)


def write_archive(spark: SparkSession, run_files: DataFrame, store: str) -> dict[str, DataFrame]:
    """Store lines and rejects, then reconciled and final results, reading each back.

    The whole-file text is gone after the lines table is written; everything downstream
    reads numbered lines from Parquet.
    """
    a = Archive(run_files)
    lines = write_table(spark, a.lines, f"{store}/lines", by_kind=True)
    stored = Archive(run_files, lines=lines)
    rejects = write_table(spark, stored.rejects(), f"{store}/rejects")
    results = write_table(spark, stored.results, f"{store}/results")
    final = write_table(spark, reconcile.final_results(results), f"{store}/final_results")
    return {"archive": stored, "lines": lines, "rejects": rejects, "results": results, "final": final}

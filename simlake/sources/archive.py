"""Run-file archive: choose the current copy of each file and number its lines.

The archive holds one row per stored file with its whole text. Every extraction job
starts here. File text never crosses the network: the superseded copies are found from
file metadata alone and removed with an anti-join, and each file is exploded into
lines inside the task that read it. Jobs then keep only the lines they need before the
first shuffle by run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simlake.io import materialize

# Superseded copies are dropped with a broadcast anti-join when there are at most this
# many of them (8 bytes each, so well under the broadcast limit); beyond it the
# anti-join shuffles instead.
MAX_BROADCAST_SUPERSEDED = 4_000_000


def current_order() -> list[F.Column]:
    """Order of a file's copies, current first: latest modified_at, then larger file_id."""
    return [F.col("modified_at").desc(), F.col("file_id").desc()]


def superseded_copies(run_files: DataFrame) -> DataFrame:
    """file_id of every copy that is not the current one of its (run_id, kind).

    Only metadata columns are read and shuffled, and the grouping combines map-side,
    so a (run_id, kind) with many copies does not gather in one task as rows.
    """
    meta = run_files.select("run_id", "kind", "file_id", "modified_at")
    keep = (meta.groupBy("run_id", "kind")
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.max_by("file_id", F.struct("modified_at", "file_id")).alias("_keep"))
            .filter(F.col("_n") > 1))
    return (meta.join(keep, ["run_id", "kind"])
            .filter(F.col("file_id") != F.col("_keep"))
            .select("file_id"))


def current_files(run_files: DataFrame) -> DataFrame:
    """One row per (run_id, kind): the copy with the latest modified_at, then larger file_id.

    The superseded ids are stored in the checkpoint folder and counted first; a bounded
    set is broadcast, so the anti-join runs inside the scan tasks and file text is
    never shuffled.
    """
    old = materialize(superseded_copies(run_files))
    if old.count() <= MAX_BROADCAST_SUPERSEDED:
        old = F.broadcast(old)
    return spread(run_files.join(old, "file_id", "left_anti"))


def spread(df: DataFrame) -> DataFrame:
    """Store the current copies of a small input once, so the several parsers of a job
    share them instead of each scanning the input and joining out old copies again.

    An input read in fewer splits than the cluster has cores is small, and copying it is
    cheap; a large archive is read in many splits and is never copied. The copy is
    written in one file per two cores' worth of tasks, and Spark packs the files back
    into as many splits as their size calls for.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return materialize(df.repartition(cores * 2))
    return df


def runs_with(run_files: DataFrame, *kinds: str) -> DataFrame:
    """run_id of every run that has a file of one of ``kinds``, readable or not."""
    return run_files.filter(F.col("kind").isin(*kinds)).select("run_id").distinct()


def split_lines(files: DataFrame) -> DataFrame:
    """Explode file text into numbered lines; the text column is dropped right away.

    Columns: run_id, kind, file_id, line_no (from 1), line (trailing CR removed),
    terminated (false only for a non-empty fragment after the last newline),
    n_lines (lines in the file, counting such a fragment).
    """
    parts = (files.filter(F.col("text").isNotNull())
             .select("run_id", "kind", "file_id", F.split("text", "\n", -1).alias("_parts")))
    parts = parts.withColumn("_n", F.size("_parts"))
    parts = parts.withColumn(
        "n_lines", F.when(F.element_at("_parts", -1) == "", F.col("_n") - 1).otherwise(F.col("_n")))
    lines = parts.select("run_id", "kind", "file_id", "n_lines", "_n",
                         F.posexplode("_parts").alias("_pos", "_raw"))
    return (lines
            .filter((F.col("_pos") < F.col("_n") - 1) | (F.col("_raw") != ""))
            .select("run_id", "kind", "file_id",
                    (F.col("_pos") + 1).cast("int").alias("line_no"),
                    F.when(F.endswith("_raw", F.lit("\r")), F.regexp_replace("_raw", r"\r\z", "")).otherwise(F.col("_raw")).alias("line"),
                    (F.col("_pos") < F.col("_n") - 1).alias("terminated"),
                    F.col("n_lines").cast("int").alias("n_lines")))


def archive_lines(run_files: DataFrame) -> DataFrame:
    """Numbered lines of the current copy of every file, including unterminated fragments."""
    return split_lines(current_files(run_files))


def complete_lines(lines: DataFrame, kind: str | None = None) -> DataFrame:
    """Lines that end with a newline, optionally of one kind; a cut last fragment is ignored."""
    out = lines.filter(F.col("terminated"))
    if kind is not None:
        out = out.filter(F.col("kind") == kind)
    return out


def unreadable_rejects(files: DataFrame) -> DataFrame:
    """A reject row for every current copy whose text could not be read (NULL)."""
    return (files.filter(F.col("text").isNull())
            .select("run_id", "kind", F.lit(0).alias("line_no"), F.lit("unreadable").alias("reason")))


def ingest_run_archive(run_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines of every current file and the rejects of unreadable ones."""
    files = current_files(run_files)
    lines = split_lines(files).select("run_id", "kind", "file_id", "line_no", "line", "terminated")
    return lines, unreadable_rejects(files)


def run_file_catalog(run_files: DataFrame) -> DataFrame:
    """Per (run_id, kind): copies, the current copy and its size, date, readability and line count."""
    cur = F.max_by(F.struct("file_id", "n_bytes", "modified_at",
                            F.col("text").isNull().alias("unreadable"),
                            (F.col("text") == "").alias("empty"),
                            (F.length("text") - F.length(F.regexp_replace("text", "\n", ""))).alias("n_lines")),
                   F.struct("modified_at", "file_id"))
    return (run_files.groupBy("run_id", "kind")
            .agg(F.count(F.lit(1)).alias("n_copies"), cur.alias("c"))
            .select("run_id", "kind", "n_copies",
                    F.col("c.file_id").alias("current_file_id"),
                    F.col("c.n_bytes").alias("n_bytes"),
                    F.col("c.modified_at").alias("modified_at"),
                    F.col("c.unreadable").alias("unreadable"),
                    F.coalesce(F.col("c.empty"), F.lit(False)).alias("empty"),
                    F.col("c.n_lines").cast("int").alias("n_lines")))


# SQL (DuckDB dialect, input tables as views) stating the same results
# independently of the DataFrame code, for tests.
RUN_FILE_CATALOG_SQL = """
SELECT run_id, kind, n_copies, file_id AS current_file_id, n_bytes, modified_at,
       text IS NULL AS unreadable, coalesce(text = '', false) AS empty,
       (length(text) - length(replace(text, chr(10), '')))::INTEGER AS n_lines
FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, kind ORDER BY modified_at DESC, file_id DESC) AS rn,
         count(*) OVER (PARTITION BY run_id, kind) AS n_copies
  FROM run_files)
WHERE rn = 1"""

# Numbered lines of the current copies, as the archive jobs read them.
CURRENT_LINES_SQL_CTE = r"""
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, kind ORDER BY modified_at DESC, file_id DESC) AS rn
    FROM run_files) WHERE rn = 1 AND text IS NOT NULL
), split AS (
  SELECT run_id, kind, file_id, string_split(text, chr(10)) AS parts FROM cur
), lines AS (
  SELECT run_id, kind, file_id, len(parts) AS n_parts,
         unnest(parts) AS raw, unnest(range(1, len(parts) + 1)) AS line_no
  FROM split
), numbered AS (
  SELECT run_id, kind, file_id, line_no::INTEGER AS line_no, regexp_replace(raw, '\r$', '') AS line,
         line_no < n_parts AS terminated
  FROM lines WHERE line_no < n_parts OR raw <> ''
)
"""

INGEST_RUN_ARCHIVE_SQL = CURRENT_LINES_SQL_CTE + "SELECT * FROM numbered"


# File names of a run directory and the kind each holds.
RUN_FILE_KINDS = {
    "vasp.out": "stdout",
    "OUTCAR": "outcar",
    "vasprun.xml": "vasprun",
    "INCAR": "incar",
    "KPOINTS": "kpoints",
    "POSCAR": "poscar",
    "ase-sort.dat": "sort",
    "params.json": "saved_params",
    "overrides.json": "overrides",
}


def scan_runs(spark, root: str, stdout_name: str = "vasp.out") -> DataFrame:
    """Read every run directory under ``root`` into the run_files shape.

    Each known file becomes one row with its whole text; the run is the directory
    holding it, and copies under a ``backup/`` folder count as copies of the same run.
    Unknown files are skipped. ``stdout_name`` names the log file if it differs.
    """
    kinds = {**RUN_FILE_KINDS, stdout_name: "stdout"}
    mapping = F.create_map(*[F.lit(x) for kv in kinds.items() for x in kv])
    raw = (spark.read.text(root, wholetext=True, recursiveFileLookup=True)
           .select(F.col("value").alias("text"), F.col("_metadata.file_path").alias("path"),
                   F.col("_metadata.file_size").alias("n_bytes"),
                   F.col("_metadata.file_modification_time").alias("modified_at")))
    name = F.element_at(F.split("path", "/"), -1)
    folder = F.regexp_replace(F.regexp_replace("path", "/[^/]*$", ""), "/backup$", "")
    rows = raw.select(F.xxhash64("path").alias("file_id"), F.regexp_replace(folder, "^file:", "").alias("run_id"),
                      mapping[name].alias("kind"), "path", "n_bytes", "modified_at", "text")
    return rows.filter(F.col("kind").isNotNull())

"""Run inputs: INCAR and KPOINTS settings, the atom permutation file, and POSCAR structures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simlake.functions import text as T
from simlake.functions.vectors import rows_times_matrix
from simlake.sources.archive import CURRENT_LINES_SQL_CTE, complete_lines


def read_run_inputs(lines: DataFrame) -> DataFrame:
    """Long table of run inputs: (run_id, layer, key, file_idx, value, value2).

    INCAR lines with '=' (comments after '!' or '#' removed) give lower-case keys,
    the later line winning; KPOINTS gives 'kpts' from its fourth line; a sort file
    gives one 'sort' row per line with the sort and resort indices.
    """
    l = complete_lines(lines).filter(F.col("kind").isin("incar", "kpoints", "sort"))
    incar = l.filter(F.col("kind") == "incar").withColumn("_body", F.regexp_replace("line", r"[!#].*$", ""))
    incar = (incar.filter(F.col("_body").contains("="))
             .select("run_id", "line_no",
                     F.lower(T.strip(F.substring_index("_body", "=", 1))).alias("key"),
                     T.strip(F.expr("substr(_body, instr(_body, '=') + 1)")).alias("value"))
             .filter(F.col("key") != ""))
    incar = (incar.groupBy("run_id", "key").agg(F.max_by("value", "line_no").alias("value"))
             .select("run_id", F.lit("incar").alias("layer"), "key", F.lit(None).cast("int").alias("file_idx"),
                     "value", F.lit(None).cast("int").alias("value2")))
    mesh = r"^\s*(\d+)\s+(\d+)\s+(\d+)"
    kp = (l.filter((F.col("kind") == "kpoints") & (F.col("line_no") == 4) & F.col("line").rlike(mesh))
          .select("run_id", F.lit("kpoints").alias("layer"), F.lit("kpts").alias("key"),
                  F.lit(None).cast("int").alias("file_idx"),
                  F.concat_ws(",", *[F.regexp_extract("line", mesh, k) for k in (1, 2, 3)]).alias("value"),
                  F.lit(None).cast("int").alias("value2")))
    pair = r"^\s*(\d+)\s+(\d+)\s*$"
    srt = (l.filter((F.col("kind") == "sort") & F.col("line").rlike(pair))
           .select("run_id", F.lit("sort").alias("layer"), F.lit("sort").alias("key"),
                   (F.col("line_no") - 1).cast("int").alias("file_idx"),
                   F.regexp_extract("line", pair, 1).try_cast("int").cast("string").alias("value"),
                   F.regexp_extract("line", pair, 2).try_cast("int").alias("value2")))
    return incar.unionByName(kp).unionByName(srt)


def read_structures(lines: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse every current POSCAR into (run_id, cell, pbc, symbols, positions) in file order.

    Returns the structures and the rejects of malformed files: each readable file of
    ``files`` that gives no structure, be it empty, short of atom lines or without
    readable numbers.
    """
    p = complete_lines(lines, "poscar")
    ln = F.col("line_no")

    def header(k):
        return F.max(F.when(ln == k, F.col("line")))

    g = p.groupBy("run_id").agg(
        header(2).alias("scale"), header(3).alias("c1"), header(4).alias("c2"), header(5).alias("c3"),
        header(6).alias("species"), header(7).alias("counts"), header(8).alias("mode"),
        F.collect_list(F.when(ln > 8, F.struct(ln.alias("n"), F.col("line").alias("l")))).alias("atom_lines"))
    s = T.to_double("scale")
    cell = F.array(*[F.transform(F.slice(T.numbers(c), 1, 3), lambda x: x * s) for c in ("c1", "c2", "c3")])
    species = F.split(F.trim("species"), r"\s+")
    counts = F.transform(F.split(F.trim("counts"), r"\s+"), lambda x: T.to_int(x))
    g = g.select("run_id", cell.alias("cell"), species.alias("species"), counts.alias("counts"),
                 F.upper(F.substring(F.trim("mode"), 1, 1)).alias("mode"), s.alias("s"), "atom_lines")
    n_atoms = F.aggregate("counts", F.lit(0), lambda acc, c: acc + c)
    g = g.withColumn("n_atoms", n_atoms)
    rows = F.slice(F.array_sort("atom_lines"), 1, F.greatest(F.col("n_atoms"), F.lit(1)))
    g = g.withColumn("_xyz", F.transform(rows, lambda r: F.slice(
        F.transform(F.split(F.trim(r["l"]), r"\s+"), lambda t: T.to_double(t)), 1, 3)))
    symbols = F.flatten(F.zip_with("species", "counts", lambda sp, c: F.array_repeat(sp, c)))
    cart = F.col("mode").isin("C", "K")
    positions = F.when(cart, F.transform("_xyz", lambda v: F.transform(v, lambda x: x * F.col("s")))) \
        .otherwise(rows_times_matrix("_xyz", "cell"))
    ok = (F.col("s").isNotNull()
          & F.forall("cell", lambda r: (F.size(r) == 3) & F.forall(r, lambda x: x.isNotNull()))
          & (F.size("species") == F.size("counts"))
          & F.forall("counts", lambda c: c.isNotNull() & (c >= 0))
          & (F.col("n_atoms") > 0)
          & (F.size("_xyz") == F.col("n_atoms"))
          & F.forall("_xyz", lambda v: (F.size(v) == 3) & F.forall(v, lambda x: x.isNotNull()))
          & F.col("mode").isNotNull())
    good = g.filter(ok).select("run_id", "cell", F.array(F.lit(True), F.lit(True), F.lit(True)).alias("pbc"),
                                symbols.alias("symbols"), positions.alias("positions"))
    readable = files.filter((F.col("kind") == "poscar") & F.col("text").isNotNull()).select("run_id")
    bad = readable.join(good, "run_id", "left_anti").select(
        "run_id", F.lit("poscar").alias("kind"), F.lit(0).alias("line_no"), F.lit("malformed").alias("reason"))
    return good, bad


def sort_arrays(inputs: DataFrame) -> DataFrame:
    """Per run with a sort file: the sort and resort index arrays in file order."""
    w = inputs.filter(F.col("layer") == "sort")
    g = w.groupBy("run_id").agg(F.array_sort(F.collect_list(F.struct("file_idx", "value", "value2"))).alias("r"))
    return g.select("run_id",
                    F.transform("r", lambda x: x["value"].cast("int")).alias("sort"),
                    F.transform("r", lambda x: x["value2"]).alias("resort"))


# SQL (DuckDB dialect, input tables as views) stating the same result independently of
# the DataFrame code, for tests.
READ_RUN_INPUTS_SQL = CURRENT_LINES_SQL_CTE + r"""
, l AS (SELECT * FROM numbered WHERE terminated)
, inc AS (
  SELECT run_id, line_no, regexp_replace(line, '[!#].*$', '') AS body FROM l WHERE kind = 'incar'
), kv AS (
  SELECT run_id, line_no, lower(trim(split_part(body, '=', 1))) AS key,
         trim(substr(body, instr(body, '=') + 1)) AS value
  FROM inc WHERE contains(body, '=')
), incar AS (
  SELECT run_id, 'incar' AS layer, key, NULL::INTEGER AS file_idx, arg_max(value, line_no) AS value,
         NULL::INTEGER AS value2
  FROM kv WHERE key <> '' GROUP BY run_id, key
), kp AS (
  SELECT run_id, 'kpoints' AS layer, 'kpts' AS key, NULL::INTEGER AS file_idx,
         concat_ws(',', regexp_extract(line, '^\s*(\d+)\s+(\d+)\s+(\d+)', 1),
                   regexp_extract(line, '^\s*(\d+)\s+(\d+)\s+(\d+)', 2),
                   regexp_extract(line, '^\s*(\d+)\s+(\d+)\s+(\d+)', 3)) AS value,
         NULL::INTEGER AS value2
  FROM l WHERE kind = 'kpoints' AND line_no = 4 AND regexp_matches(line, '^\s*(\d+)\s+(\d+)\s+(\d+)')
), srt AS (
  SELECT run_id, 'sort' AS layer, 'sort' AS key, (line_no - 1)::INTEGER AS file_idx,
         TRY_CAST(regexp_extract(line, '^\s*(\d+)\s+(\d+)\s*$', 1) AS INTEGER)::VARCHAR AS value,
         TRY_CAST(regexp_extract(line, '^\s*(\d+)\s+(\d+)\s*$', 2) AS INTEGER) AS value2
  FROM l WHERE kind = 'sort' AND regexp_matches(line, '^\s*(\d+)\s+(\d+)\s*$')
)
SELECT * FROM incar UNION ALL SELECT * FROM kp UNION ALL SELECT * FROM srt"""

"""Magnetic moments and dipoles of spin-polarised runs, by ionic step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simlake.functions import text as T
from simlake.operators.reconcile import in_user_order

# Zero width, in front of each line that starts an SCF iteration.
ITERATION_START = r"(?md)^(?=[^\n]*Iteration[ \t]+\d+[ \t]*\([ \t]*\d+[ \t]*\))"
TABLE = "magnetization (x)"
RULE = r"^\s*-+\s*$"


def _last_line(marker: str) -> Column:
    return F.try_element_at(F.regexp_extract_all("part", F.lit(rf"(?md)^[^\n]*{marker}[^\n]*"), F.lit(0)), F.lit(-1))


def _values_after(line: Column, marker: str, n: int) -> Column:
    """The ``n`` words after ``marker`` as numbers; unreadable and missing ones are NULL."""
    words = F.split(F.trim(F.regexp_extract(line, rf"{marker}(.*)$", 1)), r"\s+")
    return F.array(*[T.to_double(F.get(words, F.lit(i))) for i in range(n)])


def _table_rows(after_title: Column) -> Column:
    """The atoms' lines of a table: after the title's line come a blank line, a heading and
    a rule, then the atoms up to the next rule. NULL if that rule or any of these is missing."""
    lines = F.split(after_title, "\n")
    rest = F.slice(lines, 5, F.size(lines))
    end = F.array_position(F.transform(rest, lambda r: r.rlike(RULE)), True)
    return F.when((F.trim(F.get(lines, F.lit(1))) == "") & F.get(lines, F.lit(3)).rlike(RULE) & (end > 1), F.slice(rest, 1, (end - 1).cast("int")))


def magnetic_moments(files: DataFrame) -> DataFrame:
    """Total moment, per-atom moments in the user's order and dipole of every step.

    ``files`` has outcar_id, run_id, resort (file place of each user atom) and text. A step
    lasts from an SCF iteration that names it to the next that names another, and its last
    values count. A value that is missing, unreadable or in a table cut short is NULL.
    """
    whole_lines = F.regexp_replace(F.regexp_replace("text", r"[^\n]*\z", ""), "\r\n", "\n")
    parts = files.select("outcar_id", "run_id", "resort", F.posexplode(F.split(whole_lines, ITERATION_START)).alias("pos", "part"))
    step = T.extract_int(F.substring_index("part", "\n", 1), r"Iteration[ \t]+(\d+)[ \t]*\([ \t]*\d+[ \t]*\)")
    electrons, dipole = _last_line("number of electron"), _last_line("dipolmoment")
    after_title = F.when(F.col("part").contains(TABLE), F.substring_index("part", TABLE, -1))
    parts = parts.select(
        "outcar_id", "run_id", "resort", "pos", step.alias("step"),
        electrons.isNotNull().alias("has_total"), _values_after(electrons, "magnetization", 1)[0].alias("total"),
        dipole.isNotNull().alias("has_dipole"), _values_after(dipole, "dipolmoment", 3).alias("dipole"),
        after_title.isNotNull().alias("has_table"), _table_rows(after_title).alias("table")).where("step is not null")

    def last(value: str, found: str) -> Column:
        return F.max_by(value, F.when(F.col(found), F.col("pos"))).alias(value)

    steps = parts.groupBy("outcar_id", "step").agg(
        F.first("run_id").alias("run_id"), F.first("resort").alias("resort"),
        last("total", "has_total"), last("dipole", "has_dipole"), last("table", "has_table"))
    moments = F.transform("table", lambda r: T.to_double(F.element_at(F.split(F.trim(r), r"\s+"), -1)))
    steps = steps.withColumn("moments", moments)
    return steps.select(
        "outcar_id", "step", "run_id", F.col("total").alias("magmom"), in_user_order("moments")[0].alias("magmoms"),
        F.when(F.forall("dipole", lambda x: x.isNotNull()), F.col("dipole")).alias("dipole"))

"""Frames from vasprun.xml files, including files cut short.

Each closed <calculation> element is pulled out of the file text with one regular
expression and parsed with built-in string and array functions; an element that
was cut before its closing tag never matches, so it gives no frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simlake.functions import text as T
from simlake.functions.vectors import rows_times_matrix
from simlake.operators.outcar import KBAR_TO_EV_A3


def _varray(element: F.Column, name: str) -> F.Column:
    """Rows of the <varray name="..."> inside ``element`` as array<array<double>>, NULL if absent."""
    pattern = rf'(?s)<varray name="{name}"\s*>(.*?)</varray>'
    body = F.regexp_extract(element, pattern, 1)
    rows = F.regexp_extract_all(body, F.lit(r"<v>(.*?)</v>"), 1)
    return F.when(element.rlike(pattern), F.transform(rows, lambda r: T.numbers(r)))


def _energy(element: F.Column, name: str) -> F.Column:
    return T.extract_double(element, rf'name="{name}">\s*({T.NUM})', 1)


def xml_frames(files: DataFrame) -> DataFrame:
    """One row per closed <calculation> of each run's current vasprun.xml copy."""
    x = files.filter((F.col("kind") == "vasprun") & F.col("text").isNotNull())
    x = x.select("run_id", F.posexplode(
        F.regexp_extract_all("text", F.lit(r"(?s)<calculation>(.*?)</calculation>"), 1)).alias("pos", "c"))
    scsteps = F.regexp_extract_all("c", F.lit(r"(?s)<scstep>(.*?)</scstep>"), 1)
    x = x.select("run_id", (F.col("pos") + 1).cast("int").alias("step"),
                 F.regexp_replace("c", r"(?s)<scstep>.*?</scstep>", "").alias("own"),
                 F.size(scsteps).cast("int").alias("n_scf"),
                 F.element_at(scsteps, -1).alias("last_sc"))
    own = F.col("own")
    free = _energy(own, "e_fr_energy")
    sc_shift = _energy(F.col("last_sc"), "e_0_energy") - _energy(F.col("last_sc"), "e_fr_energy")
    cell = _varray(own, "basis")
    stress = _varray(own, "stress")
    stress6 = F.when(F.size(stress) == 3, F.transform(
        F.array(stress[0][0], stress[1][1], stress[2][2], stress[1][2], stress[0][2], stress[0][1]),
        lambda v: v * F.lit(KBAR_TO_EV_A3)))
    x = x.select("run_id", "step", free.alias("free_energy"),
                 F.when(F.col("n_scf") > 0, free + sc_shift).otherwise(_energy(own, "e_0_energy")).alias("energy"),
                 "n_scf", stress6.alias("stress"), cell.alias("cell"),
                 _varray(own, "positions").alias("_frac"), _varray(own, "forces").alias("forces"))
    return x.select("run_id", "step", "free_energy", "energy", "n_scf", "stress", "cell",
                    rows_times_matrix("_frac", "cell").alias("positions"), "forces")

"""Exported inputs read back to the same structure; model failures become rows."""

import os
import tempfile

from pyspark.sql import functions as F

from fixtures import run_files
from simlake.operators import scoring
from simlake.plans import jobs

SKEWED = [[5.0, 0.0, 0.0], [2.5, 4.0, 0.0], [1.0, 1.5, 6.0]]


def test_scores_one_row_per_structure_with_errors_as_rows(spark):
    g = spark.createDataFrame(
        [(1, "s", 1, None, None, ["Ar", "Ar"], [[0.0, 0.0, 0.0], [3.8, 0.0, 0.0]]),
         (2, "s", 2, None, None, ["Ar", "Ar"], [[0.0, 0.0, 0.0], [0.0, 0.0, 0.0]]),
         (3, "s", 3, None, None, ["Ar"], [[0.0, 0.0, 0.0], [1.0, 0.0, 0.0]])],
        "structure_id bigint, series_id string, seq int, cell array<array<double>>, pbc array<boolean>, "
        "symbols array<string>, positions array<array<double>>")
    rows = {r.structure_id: r for r in scoring.score_structures(g).collect()}
    assert rows[1].error is None and rows[1].energy < 0
    assert abs(rows[1].forces[0][0] + rows[1].forces[1][0]) < 1e-12
    assert rows[2].energy is None and "share a position" in rows[2].error
    assert "one 3-vector per symbol" in rows[3].error
    by_series = scoring.score_structures(g, by="series_id").orderBy("structure_id").collect()
    assert [r.structure_id for r in by_series] == [1, 2, 3]
    assert by_series[0].energy == rows[1].energy
    assert scoring.score_structures(g).filter(F.col("error").isNull()).count() == 1


def test_remote_inputs_hold_the_structure_in_user_order(spark, tmp_path):
    # A run made up for the test; its sort file puts the oxygen first.
    poscar = "x\n1.0\n10 0 0\n0 10 0\n0 0 10\nH O\n2 1\nCartesian\n1 0 0\n2 0 0\n3 0 0\n"
    rows = [("a", "poscar", poscar), ("a", "sort", "1 2\n2 0\n0 1\n"), ("a", "incar", "ENCUT = 400\n"), ("b", "incar", "ENCUT = 300\n")]
    run_files(spark, rows).write.parquet(str(tmp_path / "run_files.parquet"))
    files = {(r.run_id, r.kind): r.text for r in jobs.prepare_remote_inputs(spark, str(tmp_path)).collect()}
    lines = files["a", "poscar"].splitlines()
    assert lines[5:8] == ["O H", "1 2", "Direct"] and [round(float(line.split()[0]), 9) for line in lines[8:]] == [0.3, 0.1, 0.2]
    assert files["a", "sort"] == "0 0\n1 1\n2 2\n" and "ENCUT = 400" in files["a", "incar"]
    assert not any(run == "b" for run, _ in files)

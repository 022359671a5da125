"""Batch inference of energies and forces over structure tables with a user's model.

A model is any object made by a factory (called once per task, or once per group) and
called as ``model(symbols, positions, cell, pbc) -> (energy, forces)``. Structures
stream through it in Arrow batches; a structure whose evaluation fails becomes a row
with an ``error`` instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simlake.session import ship_with_tasks

SCORE_SCHEMA = "structure_id long, energy double, forces array<array<double>>, error string"
INPUT_COLUMNS = ["structure_id", "symbols", "positions", "cell", "pbc"]


class PairPotential:
    """Example model: a Lennard-Jones pair potential without periodic images.

    Parameters are one (epsilon eV, sigma Å) pair for every species pair; it stands in for
    a user's trained model and shows the interface.
    """

    def __init__(self, epsilon: float = 0.0103, sigma: float = 3.4, cutoff: float = 10.0):
        self.epsilon, self.sigma, self.cutoff = epsilon, sigma, cutoff

    def __call__(self, symbols, positions, cell, pbc):
        r = np.asarray([np.asarray(p, dtype=float) for p in positions])
        if r.ndim != 2 or r.shape[1] != 3 or len(r) != len(symbols):
            raise ValueError("positions must be one 3-vector per symbol")
        if not np.isfinite(r).all():
            raise ValueError("positions are not finite")
        d = r[:, None, :] - r[None, :, :]
        dist = np.sqrt((d ** 2).sum(-1))
        np.fill_diagonal(dist, np.inf)
        if (dist < 1e-8).any():
            raise ValueError("two atoms share a position")
        mask = dist < self.cutoff
        sr6 = np.where(mask, (self.sigma / dist) ** 6, 0.0)
        energy = float(2.0 * self.epsilon * (sr6 ** 2 - sr6).sum())
        mag = np.where(mask, 24.0 * self.epsilon * (2.0 * sr6 ** 2 - sr6) / dist ** 2, 0.0)
        forces = (mag[:, :, None] * d).sum(axis=1)
        return energy, forces


def pair_potential() -> PairPotential:
    return PairPotential()


def _score_frame(model, pdf: pd.DataFrame) -> pd.DataFrame:
    out = {"structure_id": [], "energy": [], "forces": [], "error": []}
    for row in pdf.itertuples(index=False):
        out["structure_id"].append(row.structure_id)
        try:
            e, f = model(list(row.symbols), list(row.positions), row.cell, row.pbc)
            out["energy"].append(float(e))
            out["forces"].append([list(map(float, v)) for v in np.asarray(f)])
            out["error"].append(None)
        except Exception as exc:
            out["energy"].append(None)
            out["forces"].append(None)
            out["error"].append(f"{type(exc).__name__}: {exc}")
    return pd.DataFrame(out)


def score_structures(structures: DataFrame, model_factory: Callable[[], Callable] = pair_potential,
                     by: str | None = None, order_by: str = "seq") -> DataFrame:
    """Energies and forces of every structure from ``model_factory()``'s model.

    Without ``by`` each task builds one model and scores its partition batch by batch.
    With ``by`` (such as series_id) one model instance sees each group in ``order_by``
    order, for models that keep state between calls.
    """
    cols = INPUT_COLUMNS + ([by, order_by] if by else [])
    s = structures.select(*dict.fromkeys(cols))
    if by is None:
        def run(batches):
            model = model_factory()
            for pdf in batches:
                yield _score_frame(model, pdf)
        return s.mapInPandas(run, SCORE_SCHEMA)

    def run_group(pdf: pd.DataFrame) -> pd.DataFrame:
        return _score_frame(model_factory(), pdf.sort_values(order_by))
    return s.groupBy(by).applyInPandas(run_group, SCORE_SCHEMA)


def path_barriers(images: DataFrame, scores: DataFrame) -> DataFrame:
    """Energy barrier of every path from the scores of its images, in eV.

    ``images`` has structure_id, pair_id and image (from 0). The barrier is how far the
    highest image lies above the start, ``reverse_barrier`` above the end. Images that the
    model could not score are counted; if there are any, the energies are NULL, as the
    highest image may be among them.
    """
    scored = images.select("structure_id", "pair_id", "image").join(scores.select("structure_id", "energy"), "structure_id")
    path = scored.groupBy("pair_id").agg(
        F.count("*").alias("n_images"), F.count_if(F.col("energy").isNull()).alias("n_failed"),
        F.min_by("energy", "image").alias("start"), F.max_by("energy", "image").alias("end"),
        F.max("energy").alias("top"), F.max_by("image", F.struct("energy", -F.col("image"))).alias("top_image"))

    def whole(value: Column) -> Column:
        return F.when(F.col("n_failed") == 0, value)

    return path.select(
        "pair_id", "n_images", "n_failed", whole(F.col("top_image")).alias("top_image"), whole(F.col("top") - F.col("start")).alias("barrier"),
        whole(F.col("top") - F.col("end")).alias("reverse_barrier"), whole(F.col("end") - F.col("start")).alias("reaction_energy"))


ship_with_tasks(__name__)

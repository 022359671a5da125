"""The anchored change test between consecutive structures of a series.

A structure is compared with the last one that was recomputed (the anchor), not with
its direct predecessor, so small cell drifts add up until they cross the tolerance.
The fold is sequential by nature; batch and streaming jobs both drive this one class
over rows in series order, keeping only the anchor as state.
"""

from __future__ import annotations

import numpy as np

from simlake.session import ship_with_tasks

POSITION_TOLERANCE = 1e-15
DEFAULT_CELL_TOLERANCE = 1e-8

REUSE = "reuse"
RECOMPUTE = "recompute"
INVALID = "invalid"


def _matrix(v) -> np.ndarray | None:
    if v is None:
        return None
    rows = [np.asarray(r, dtype=float) for r in v]
    if not rows:
        return np.zeros((0, 0))
    if len({r.shape for r in rows}) != 1:
        return None
    return np.vstack(rows)


def _same_shape_close(a: np.ndarray | None, b: np.ndarray | None, within: float, strict: bool) -> bool:
    """True when both are absent, or equally shaped with every difference within bounds."""
    if a is None or b is None:
        return a is None and b is None
    if a.shape != b.shape:
        return False
    if a.size == 0:
        return True
    d = float(np.max(np.abs(a - b)))
    if np.isnan(d):
        return False
    return d < within if strict else d <= within


class ChangeTracker:
    """Anchor of one series and the change test against it."""

    def __init__(self, cell_tolerance: float = DEFAULT_CELL_TOLERANCE):
        self.cell_tolerance = cell_tolerance
        self.anchor: dict | None = None

    def observe(self, structure_id, symbols, cell, pbc, positions) -> tuple[str, list[str], int | None]:
        """Classify one structure; returns (action, changed fields, anchor id compared with)."""
        structure_id = int(structure_id)
        symbols = [str(x) for x in symbols] if symbols is not None else None
        pbc = [bool(x) for x in pbc] if pbc is not None else None
        pos = _matrix(positions)
        cel = _matrix(cell)
        a = self.anchor
        if a is None:
            self.anchor = {"id": structure_id, "symbols": symbols, "cell": cel, "pbc": pbc, "positions": pos}
            return RECOMPUTE, [], None
        if symbols != a["symbols"]:
            return INVALID, [], a["id"]
        changed = []
        if not _same_shape_close(pos, a["positions"], POSITION_TOLERANCE, strict=False):
            changed.append("positions")
        if not _same_shape_close(cel, a["cell"], self.cell_tolerance, strict=True):
            changed.append("cell")
        if pbc != a["pbc"]:
            changed.append("pbc")
        anchor_id = a["id"]
        if not changed:
            return REUSE, [], anchor_id
        self.anchor = {"id": structure_id, "symbols": symbols, "cell": cel, "pbc": pbc, "positions": pos}
        return RECOMPUTE, changed, anchor_id


ship_with_tasks(__name__)

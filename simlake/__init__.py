"""simlake: Spark jobs for archives and live streams of atomistic simulation runs.

Raw program output (stdout logs, OUTCAR, vasprun.xml, inputs) is turned into typed
tables of frames, SCF iterations, sessions and settings; results are reconciled
across files, audited, and compared across methods and parameter sweeps.
"""

__all__ = ["io"]

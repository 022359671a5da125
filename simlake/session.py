"""Session settings the library relies on for correct results."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Spark 4.1 can report the partitioning of a union as that of its inputs even when the
# inputs were shuffled separately, and then skip the shuffle a later grouping needs, so
# one key comes out as several groups. Every job here groups unions of per-source tables
# by run, so this planner shortcut is switched off.
SAFE_SETTINGS = {
    "spark.sql.unionOutputPartitioning": "false",
}


def use_safe_settings(spark: SparkSession) -> None:
    """Apply the settings above to ``spark``; cheap and idempotent."""
    for k, v in SAFE_SETTINGS.items():
        spark.conf.set(k, v)


def ship_with_tasks(module_name: str) -> None:
    """Serialize the functions of ``module_name`` by value into Python tasks, so pandas
    code runs on executors that do not have this package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])

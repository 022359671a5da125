"""Structured Streaming jobs over live logs, structure feeds and newly landed run files.

Every job reads its source as a file stream, keeps its progress in a checkpoint under
the job's store folder, and runs until the data available at start is processed
(``availableNow``), so scheduling it again resumes where it stopped. Stores live under
the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from simlake.functions import text as T
from simlake.io import materialize
from simlake.functions.changes import INVALID, RECOMPUTE
from simlake.plans.archive import Archive
from simlake.operators import reconcile, structures
from simlake.session import ship_with_tasks
from simlake.sinks import stored
from simlake.streaming import live
from simlake.streaming.versioned import TOUCHED, current, mark_touched, run_bucket, versions, versions_of, write_version

DEFAULT_MAX_FILES = 16

LOG_SCHEMA = ("run_id string, host string, line_no bigint, line string, event_time timestamp, "
              "arrived_at timestamp")
STORED_LINE_SCHEMA = StructType([
    StructField("run_id", StringType()), StructField("line_no", LongType()), StructField("host", StringType()),
    StructField("line", StringType()), StructField("event_time", TimestampType()),
    StructField("first_arrival", TimestampType())])

# Derived tables a live job can keep current, each built from stored lines. Session
# tables have rows that depend only on their own session's lines, so a batch recomputes
# them from the earliest session it touched, and cycles from the earliest cycle.
LIVE_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "sessions": live.live_sessions,
    "cycles": live.live_scf_cycles,
    "steps": live.live_steps,
    "latest": lambda lines: live.latest_results(live.live_steps(lines)),
}
SESSION_TABLES = ("sessions", "steps")
TOUCHED_SESSIONS = "touched_sessions"
THROUGHPUT = "throughput"
ARRIVAL_SCHEMA = StructType([STORED_LINE_SCHEMA[c] for c in (*live.LINE_KEY, "first_arrival")])
BANNER_SCHEMA = StructType([StructField("run_id", StringType()), StructField("line_no", LongType())])
# Lowest and highest line number that a batch stored of a run.
SPAN_SCHEMA = StructType([StructField("run_id", StringType()), StructField("first_line", LongType()),
                          StructField("last_line", LongType())])
SESSION_RESULTS = "session_results"
# Part of a live store's identity: tables stored in another layout are built anew.
LIVE_LAYOUT = 2


def read_stream(spark: SparkSession, path: str, schema: str | StructType,
                max_files: int = DEFAULT_MAX_FILES) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(path)


def _run_available(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def landed_lines(spark: SparkSession, store: str, spans: DataFrame | None = None) -> DataFrame:
    """One row per (run_id, line_no) as the first batch that held the line stored it; with
    ``spans``, only from the folders that hold these."""
    table = f"{store}/lines"
    lines = (versions(spark, table, STORED_LINE_SCHEMA) if spans is None
             else versions_of(spark, table, STORED_LINE_SCHEMA, spans, by="run_id"))
    return lines.drop("batch_id")


def _spans(spark: SparkSession, store: str, first: DataFrame, batch_id: int) -> DataFrame:
    """Spans that batches up to ``batch_id`` stored of the runs in ``first``, where they reach
    that run's line ``_from``."""
    spans = versions(spark, f"{store}/{TOUCHED}", SPAN_SCHEMA).filter(F.col("batch_id") <= batch_id)
    return spans.join(first, "run_id").filter(F.col("last_line") >= F.col("_from"))


def stored_lines(spark: SparkSession, store: str) -> DataFrame:
    """The deduplicated line store: one row per (run_id, line_no), with the earliest
    arrival among all copies, also those delivered by later batches."""
    again = (versions(spark, f"{store}/arrivals", ARRIVAL_SCHEMA).groupBy(*live.LINE_KEY)
             .agg(F.min("first_arrival").alias("_again")))
    return (landed_lines(spark, store).join(again, live.LINE_KEY, "left")
            .withColumn("first_arrival", F.least("first_arrival", "_again"))
            .select(*STORED_LINE_SCHEMA.fieldNames()))


def _land(spark: SparkSession, batch: DataFrame, batch_id: int, store: str) -> DataFrame:
    """Store the batch's lines whose key no earlier batch stored, and their banner lines;
    of known lines store the arrival alone. Return the span of new lines of every run that
    got new lines."""
    ends = batch.groupBy("run_id").agg(F.min("line_no").alias("_from"), F.max("line_no").alias("_to"))
    before = _spans(spark, store, ends, batch_id - 1).filter(F.col("first_line") <= F.col("_to"))
    have = landed_lines(spark, store, before).select(*live.LINE_KEY)
    fresh = live.dedupe_lines(batch.join(have, live.LINE_KEY, "left_anti"))
    fresh = write_version(fresh.select(*STORED_LINE_SCHEMA.fieldNames()), f"{store}/lines", batch_id, by="run_id")
    again = batch.join(have, live.LINE_KEY, "left_semi").groupBy(*live.LINE_KEY).agg(F.min("arrived_at").alias("first_arrival"))
    write_version(again, f"{store}/arrivals", batch_id)
    write_version(fresh.filter(live.is_banner(F.col("line"))).select("run_id", "line_no").repartition("run_id"),
                  f"{store}/banners", batch_id)
    return mark_touched(fresh.groupBy("run_id").agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line")),
                        store, batch_id)


def _lines_from(spark: SparkSession, store: str, start: DataFrame, batch_id: int) -> DataFrame:
    """Stored lines of the runs in ``start`` from line ``_from`` on."""
    lines = landed_lines(spark, store, _spans(spark, store, start, batch_id))
    return lines.join(start, "run_id").filter(F.col("line_no") >= F.col("_from")).drop("_from")


def _from_earliest_session(spark: SparkSession, store: str, spans: DataFrame, batch_id: int) -> DataFrame:
    """Stored lines of the runs in ``spans`` from the start of the earliest session a
    new line falls in (or that a new banner cuts), with their sessions.

    Session numbers only grow as banners arrive, so every session from there on is
    recomputed and earlier sessions keep their stored rows.
    """
    known = versions(spark, f"{store}/banners", BANNER_SCHEMA).drop("batch_id")
    banners = (known.join(spans, "run_id", "left_semi").groupBy("run_id")
               .agg(F.array_sort(F.collect_list("line_no")).alias("_banners")))
    b = F.coalesce(F.col("_banners"), F.array().cast("array<bigint>"))
    start = spans.join(banners, "run_id", "left").select(
        "run_id", F.greatest(F.lit(1), F.size(F.filter(b, lambda x: x < F.col("first_line")))).alias("_s"), "_banners")
    start = start.select("run_id", (F.col("_s") - 1).cast("int").alias(live.SESSION_OFFSET),
                         F.when(F.col("_s") > 1, F.element_at("_banners", F.col("_s"))).otherwise(F.lit(0))
                         .cast("bigint").alias("_from"))
    start = materialize(start)
    lines = _lines_from(spark, store, start, batch_id)
    # The stored banners tell where sessions start, so the text of the lines isn't read for it.
    marks = known.join(start, "run_id").filter(F.col("line_no") >= F.col("_from")).select("run_id", "line_no", F.lit(True).alias("_banner"))
    marks = marks.unionByName(lines.select("run_id", "line_no", F.lit(False).alias("_banner")))
    return live.with_sessions(lines, counts=materialize(live.banner_counts(marks, F.col("_banner"))))


def _cycles_from_earliest(spark: SparkSession, store: str, spans: DataFrame, batch_id: int) -> DataFrame:
    """SCF cycles of the runs in ``spans``, from the one on that their first new line falls in.

    A new line never joins two cycles into one, so cycle numbers only grow and earlier
    cycles keep their stored rows.
    """
    schema = live.live_scf_cycles(spark.createDataFrame([], STORED_LINE_SCHEMA)).schema
    new = spans.select("run_id", F.col("first_line").alias("_new"))
    marks = (versions(spark, f"{store}/{TOUCHED}", SPAN_SCHEMA).filter(F.col("batch_id") < batch_id)
             .join(new, "run_id", "left_semi"))
    known = (versions_of(spark, f"{store}/cycles", schema, marks).join(new, "run_id").groupBy("run_id", "_new", "cycle")
             .agg(F.max_by(F.struct("first_line", (F.col("cum_scf") - F.col("n_scf")).alias("scf")), "batch_id").alias("c")))
    last = (known.filter(F.col("c.first_line") < F.col("_new")).groupBy("run_id")
            .agg(F.max_by(F.struct("cycle", "c.first_line", "c.scf"), "cycle").alias("c")))
    start = materialize(new.join(last, "run_id", "left").select(
        "run_id", F.coalesce("c.first_line", F.lit(0)).alias("_from"),
        F.coalesce(F.col("c.cycle") - 1, F.lit(0)).alias("_cycles"), F.coalesce("c.scf", F.lit(0)).alias("_scf")))
    cycles = live.live_scf_cycles(_lines_from(spark, store, start.select("run_id", "_from"), batch_id)).join(start, "run_id")
    return cycles.select("run_id", (F.col("cycle") + F.col("_cycles")).alias("cycle"), "first_line", "n_scf",
                         (F.col("cum_scf") + F.col("_scf")).alias("cum_scf"))


def live_pipeline(spark: SparkSession, source: str, store: str, tables: list[str],
                  max_files: int = DEFAULT_MAX_FILES) -> None:
    """Land live lines and keep the named ``tables`` current for the runs a batch touched."""
    wanted = set(tables)
    if "latest" in wanted:
        wanted.add("steps")

    def process(batch: DataFrame, batch_id: int) -> None:
        spans = _land(spark, batch, batch_id, store)
        if THROUGHPUT in wanted:
            new = landed_lines(spark, store, spans.withColumn("batch_id", F.lit(batch_id)))
            write_version(live.throughput_parts(new), f"{store}/{THROUGHPUT}", batch_id)
        if wanted & set(SESSION_TABLES):
            recent = _from_earliest_session(spark, store, spans, batch_id)
            written = {name: write_version(LIVE_TABLES[name](recent), f"{store}/{name}", batch_id)
                       for name in SESSION_TABLES if name in wanted}
            if "latest" in wanted:
                write_version(live.session_results(written["steps"]), f"{store}/{SESSION_RESULTS}", batch_id)
            mark_touched(recent.select("run_id", "session"), store, batch_id, TOUCHED_SESSIONS)
        if "latest" in wanted:
            schema = live.session_results(written["steps"]).schema
            results = current(spark, store, SESSION_RESULTS, schema, keys=("run_id", "session"), touched=TOUCHED_SESSIONS, runs=spans)
            write_version(live.latest_session_results(results), f"{store}/latest", batch_id)
        if "cycles" in wanted:
            write_version(_cycles_from_earliest(spark, store, spans, batch_id), f"{store}/cycles", batch_id)

    writer = read_stream(spark, source, LOG_SCHEMA, max_files).writeStream.foreachBatch(process)
    _run_available(writer, f"{store}/_checkpoint")


def live_throughput(spark: SparkSession, store: str) -> DataFrame:
    """Work done per host and hour, from the counts that each batch stored of its new lines."""
    schema = live.throughput_parts(spark.createDataFrame([], STORED_LINE_SCHEMA)).schema
    return live.throughput(versions(spark, f"{store}/{THROUGHPUT}", schema))


def live_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Current rows of a live table kept by :func:`live_pipeline`."""
    sample = LIVE_TABLES[name](spark.createDataFrame([], STORED_LINE_SCHEMA))
    if name in SESSION_TABLES:
        return current(spark, store, name, sample.schema, keys=("run_id", "session"), touched=TOUCHED_SESSIONS)
    if name == "cycles":
        return current(spark, store, name, sample.schema, keys=("run_id", "cycle"), touched=name)
    return current(spark, store, name, sample.schema)


# ---------------------------------------------------------------- run lifecycle events with keyed state

# A line that makes an event, the last line of a run so far, or a run found stalled there.
MARKER_SCHEMA = "run_id string, line_no bigint, kind int, exit_code int, event_time timestamp"
BANNER, ENERGY, EXIT, LAST, STALLED = range(5)
STATUS_STATE = "last_line bigint, last_time bigint, last_is_exit boolean"
# Lines that come later than this may be dropped; the delay doesn't postpone stall reports.
STATUS_LATENESS = "1000 days"


def _line_markers(idle_ms: int, delay_ms: int, time_zone: str):
    """Markers of a run's new lines. The state holds the run's last line alone, so a batch
    costs what its own lines cost, however long the run."""
    energy_re, exit_re = T.ENERGY_RE, T.EXIT_RE

    def run(key, pdfs, state):
        before = last = tuple(state.get) if state.exists else (-1, 0, False)
        markers = []
        for pdf in pdfs:
            # Pandas sees timestamps as wall-clock times of the session time zone.
            micros = pdf["event_time"].astype("datetime64[us]").astype("int64")
            for line_no, line, t in zip(pdf["line_no"].tolist(), pdf["line"], micros.tolist(), strict=True):
                text, left = line.strip(), exit_re.search(line)
                if text.startswith("vasp."):
                    markers.append((line_no, BANNER, None, t))
                if energy_re.match(text):
                    markers.append((line_no, ENERGY, None, t))
                if left:
                    markers.append((line_no, EXIT, int(left.group(1)), t))
                last = max(last, (line_no, t, left is not None))
        last_line, last_time, last_is_exit = last
        if last != before:
            markers.append((last_line, LAST, None, last_time))
        if not last_is_exit:
            due = int(pd.Timestamp(last_time, unit="us").tz_localize(time_zone).value // 1_000_000) + idle_ms - delay_ms - 1
            if state.hasTimedOut or due < state.getCurrentWatermarkMs():
                markers.append((last_line, STALLED, None, last_time))
            else:
                state.setTimeoutTimestamp(max(due, state.getCurrentWatermarkMs() + 1))
        state.update(last)
        out = pd.DataFrame([(key[0], *m) for m in markers], columns=["run_id", "line_no", "kind", "exit_code", "event_time"])
        out["event_time"] = pd.to_datetime(out["event_time"].astype("Int64"), unit="us")
        yield out.astype({"exit_code": "Int64", "kind": "int32", "line_no": "int64"})
    return run


def status_events(markers: DataFrame, nsw: int) -> DataFrame:
    """Lifecycle events from the stored markers, numbering sessions by the banners known by
    now; a run counts as stalled only where its last line is still the last."""
    m = live.with_sessions(markers.dropDuplicates(["run_id", "line_no", "kind"]), F.col("kind") == BANNER)
    in_session = Window.partitionBy("run_id", "session").orderBy("line_no")
    limit = (m.filter(F.col("kind") == ENERGY).withColumn("_n", F.row_number().over(in_session))
             .filter(F.col("_n") == nsw).drop("_n"))
    ends = m.filter(F.col("kind") == LAST).groupBy("run_id").agg(F.max("line_no").alias("line_no"))
    stalled = m.filter(F.col("kind") == STALLED).join(ends, ["run_id", "line_no"], "left_semi")
    kind = F.col("kind")
    events = m.filter(kind.isin(BANNER, EXIT)).unionByName(limit).unionByName(stalled)
    name = (F.when(kind == BANNER, F.when(F.col("session") == 1, "started").otherwise("restarted"))
            .when(kind == EXIT, F.when(F.col("exit_code") == 0, "finished").otherwise("failed"))
            .when(kind == ENERGY, "step_limit_reached").otherwise("stalled"))
    return events.select("run_id", "session", name.alias("event"), "line_no", "event_time", "exit_code")


def stream_run_status(spark: SparkSession, source: str, store: str, nsw: int = live.DEFAULT_NSW,
                      idle_timeout_s: float = live.DEFAULT_IDLE_TIMEOUT_S, lateness: str = STATUS_LATENESS,
                      max_files: int = DEFAULT_MAX_FILES) -> DataFrame:
    """Lifecycle events of live runs with per-run state and an event-time timeout.

    Each batch appends the markers of its own lines, which may come in any order and more
    than once; events follow from all markers when they are read. A run whose last line is
    not an exit line is reported as stalled once the stream's latest event_time is
    ``idle_timeout_s`` past it, until it goes on.
    """
    delay_ms = int(pd.Timedelta(lateness).total_seconds() * 1000)
    s = read_stream(spark, source, LOG_SCHEMA, max_files).withWatermark("event_time", lateness)
    markers = s.groupBy("run_id").applyInPandasWithState(
        _line_markers(int(idle_timeout_s * 1000), delay_ms, spark.conf.get("spark.sql.session.timeZone")),
        MARKER_SCHEMA, STATUS_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    out = f"{store}/markers"
    writer = markers.writeStream.format("parquet").option("path", out).outputMode("append")
    _run_available(writer, f"{store}/_checkpoint")
    return status_events(stored(spark, out, StructType.fromDDL(MARKER_SCHEMA)), nsw)


# ---------------------------------------------------------------- structure feed

GEO_SCHEMA = ("structure_id long, series_id string, seq int, source string, captured_at timestamp, "
              "cell array<array<double>>, pbc array<boolean>, symbols array<string>, "
              "positions array<array<double>>")
FEED_COLUMNS = ("structure_id", "series_id", "seq", "cell", "pbc", "symbols", "positions")


def _latest_decisions(rows: DataFrame) -> DataFrame:
    """The decision on every structure by the last batch that took one."""
    newest = F.max_by(F.struct(*[c for c in rows.columns if c != "batch_id"]), "batch_id")
    return rows.groupBy("structure_id").agg(newest.alias("d")).select("d.*")


def stream_changed_structures(spark: SparkSession, source: str, store: str,
                              cell_tolerance: float = structures.DEFAULT_CELL_TOLERANCE,
                              max_files: int = DEFAULT_MAX_FILES) -> DataFrame:
    """Structures that differ from their series' anchor (recompute) or are invalid.

    Structures may arrive in any order and more than once. Each batch decides again on a
    series from its earliest new structure on, starting from the anchor that held just
    before it, so structures that arrive in order cost one comparison each.
    """
    feed_schema = StructType([f for f in StructType.fromDDL(GEO_SCHEMA) if f.name in FEED_COLUMNS])
    decision_schema = StructType.fromDDL(structures.CHANGE_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        buckets = [r[0] for r in batch.select(run_bucket("series_id")).distinct().collect()]

        def before(table: str, schema: StructType) -> DataFrame:
            return versions(spark, f"{store}/{table}", schema, keep_bucket=True).filter(
                (F.col("batch_id") < batch_id) & F.col("run_bucket").isin(buckets)).drop("run_bucket")

        known = before("structures", feed_schema).drop("batch_id")
        new = materialize(batch.select(*FEED_COLUMNS).dropDuplicates(["structure_id"])
                          .join(known, "structure_id", "left_anti"))
        write_version(new, f"{store}/structures", batch_id, by="series_id")
        first = new.groupBy("series_id").agg(F.min("seq").alias("first"))
        anchors = (_latest_decisions(before("decisions", decision_schema)).join(first, "series_id")
                   .filter((F.col("action") == RECOMPUTE) & (F.col("seq") < F.col("first")))
                   .groupBy("series_id").agg(F.max_by("structure_id", "seq").alias("anchor")))
        start = materialize(first.join(anchors, "series_id", "left"))
        rows = known.unionByName(new).join(start, "series_id").filter("seq >= first OR structure_id = anchor")
        decisions = structures.detect_changes(rows, cell_tolerance).join(
            start.select(F.col("anchor").alias("structure_id")), "structure_id", "left_anti")
        write_version(decisions, f"{store}/decisions", batch_id, by="series_id")

    writer = read_stream(spark, source, GEO_SCHEMA, max_files).writeStream.foreachBatch(process)
    _run_available(writer, f"{store}/_checkpoint")
    decided = _latest_decisions(versions(spark, f"{store}/decisions", decision_schema))
    return decided.filter(F.col("action").isin(RECOMPUTE, INVALID))


# ---------------------------------------------------------------- run files landing in batches

RUN_FILES_SCHEMA = ("file_id bigint, run_id string, kind string, path string, n_bytes bigint, "
                    "modified_at timestamp, text string")


def incremental_archive(spark: SparkSession, source: str, store: str,
                        max_files: int = DEFAULT_MAX_FILES) -> dict[str, DataFrame]:
    """Keep current files, lines, reconciled results and final results of every run as
    run files land; each batch recomputes only the runs it touched."""
    file_schema = StructType.fromDDL(RUN_FILES_SCHEMA)

    def process(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("run_id").distinct().cache()
        last = (versions(spark, f"{store}/{TOUCHED}", touched.schema).filter(F.col("batch_id") < batch_id)
                .join(touched, "run_id", "left_semi").groupBy("run_id").agg(F.max("batch_id").alias("batch_id")))
        before = (versions_of(spark, f"{store}/files", file_schema, last, by="run_id")
                  .join(last, ["run_id", "batch_id"], "left_semi").drop("batch_id"))
        files = write_version(Archive(before.unionByName(batch.select(*file_schema.fieldNames()))).files,
                              f"{store}/files", batch_id, by="run_id")
        mark_touched(touched, store, batch_id)
        a = Archive(files)
        a.files = files  # these are the current copies already
        write_version(a.lines.drop("n_lines"), f"{store}/lines", batch_id, by="run_id")
        write_version(a.unreadable, f"{store}/rejects", batch_id)
        results = write_version(a.results, f"{store}/results", batch_id)
        write_version(reconcile.final_results(results), f"{store}/final", batch_id)
        touched.unpersist()

    writer = read_stream(spark, source, RUN_FILES_SCHEMA, max_files).writeStream.foreachBatch(process)
    _run_available(writer, f"{store}/_checkpoint")
    empty = Archive(spark.createDataFrame([], file_schema))
    return {name: current(spark, store, name, df.schema)
            for name, df in (("files", empty.files), ("lines", empty.lines.drop("n_lines")), ("rejects", empty.unreadable),
                             ("results", empty.results),
                             ("final", reconcile.final_results(empty.results)))}


ship_with_tasks(__name__)

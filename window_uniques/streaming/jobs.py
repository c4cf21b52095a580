"""Streaming counts of distinct users per window or period.

Pipeline (``run_pipeline``)::

    messages stream -> decode (once) -> decoded table --> valid: dedup (window, uid) -> count
                                                      --> rejected: quarantine (file sink)

Without a lateness bound the messages are decoded by one query into a
narrow table (file sink, exactly once) that the counting and quarantine
queries read, so the JSON parse is paid once; with a bound, each query
decodes the source itself so that counting follows the source's micro-batches.

The counts query runs in ``update`` mode: every micro-batch emits the
windows whose count changed.  One ``foreachBatch`` writes each batch once to
every enabled sink -- a changelog partitioned by batch id (a retried batch
that already committed its partition is not written again), report messages
to a topic or folder, and the console.  ``latest_counts`` turns the
changelog back into the current table.

State lives in the checkpoint folders (RocksDB state store unless another
provider is configured).  A restart on the same folder resumes without
double counting; ``reset=True`` starts a new run folder (new checkpoints and
changelog) and replays the source from the start.  Without a lateness bound,
every late frame revises its window and dedup state grows with the distinct
(window, uid) pairs; a bound (``lateness``) lets Spark drop state of closed
windows.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from window_uniques.operators import frames as FR
from window_uniques.operators import reports as R
from window_uniques.operators.counts import stream_period_counts, stream_window_counts
from window_uniques.sources.messages import print_values

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
CHANGES_ONLY_KEY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
COUNT_KEYS_KEY = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
PARTITIONS_KEY = "spark.sql.shuffle.partitions"
#: Cores may still be joining when a query starts, and its state stays in as many partitions.
LEAST_PARTITIONS = 8
DEFAULT_TRIGGER = {"processingTime": "10 seconds"}
#: How long after a message's arrival its repeats are looked for by jobs with a lateness bound.
REPEATS_WITHIN = "2 days"

# --- streaming transformations ---------------------------------------------


def stream_reject_counts(rejected: DataFrame) -> DataFrame:
    """Running count of distinct rejected messages per reason."""
    return (
        rejected.select(*FR.MESSAGE_ID, "reject_reason")
        .dropDuplicates(list(FR.MESSAGE_ID))
        .groupBy("reject_reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def latest_counts(changelog: DataFrame, keys, value: str = "users") -> DataFrame:
    """Current value per key from a changelog: the revision of the highest batch id."""
    keys = list(keys)
    return changelog.groupBy(*keys).agg(
        F.max_by(value, "batch_id").alias(value),
        F.max("batch_id").alias("batch_id"),
        F.count(F.lit(1)).alias("revisions"),
    )


def latest_rows(changelog: DataFrame, keys) -> DataFrame:
    """For each key, the whole row written by the highest batch id."""
    keys = list(keys)
    others = [c for c in changelog.columns if c not in keys and c != "batch_id"]
    return changelog.groupBy(*keys).agg(
        F.max_by(F.struct(*others), "batch_id").alias("_row")
    ).select(*keys, "_row.*")


# --- sinks and running ------------------------------------------------------


@dataclass
class ReportSink:
    """Where report messages go: a Kafka topic or a folder (``format`` parquet/json)."""

    format: str = "parquet"
    path: str | None = None
    options: dict = field(default_factory=dict)


@dataclass
class PipelineRun:
    """Handles and output folders of a started pipeline."""

    folder: str
    changelog: str
    quarantine: str | None
    reports: ReportSink | None
    queries: list[StreamingQuery]

    def await_termination(self) -> None:
        for q in self.queries:
            q.awaitTermination()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that a stream will read before its first file arrives."""
    p, fs = _hadoop_fs(spark, path)
    fs.mkdirs(p)


def run_folder(spark: SparkSession, root: str, reset: bool = False) -> str:
    """The run folder under ``root``: the latest ``run-NNNN``, or a new one on reset."""
    p, fs = _hadoop_fs(spark, root)
    runs = []
    if fs.exists(p):
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if name.startswith("run-") and name[4:].isdigit():
                runs.append(int(name[4:]))
    n = max(runs) if runs else 0
    if reset and runs:
        n += 1
    return f"{root.rstrip('/')}/run-{n:04d}"


def _trigger_kwargs(trigger) -> dict:
    return dict(trigger or DEFAULT_TRIGGER)


def _use_rocksdb(spark: SparkSession) -> None:
    """Keep state in RocksDB; a batch then saves its changes, not a copy of all state."""
    for key, value in ((STATE_PROVIDER_KEY, ROCKSDB), (CHANGES_ONLY_KEY, "true")):
        if not spark.conf.get(key, None):
            spark.conf.set(key, value)


def start_query(spark: SparkSession, writer: DataStreamWriter, count_keys: bool = True) -> StreamingQuery:
    """Start a query that shuffles into one partition a core, or into fewer if the session does.

    Every micro-batch opens and saves the state of every partition, however few rows it
    has, so Spark's usual 200 take longer than the counting.  The number is kept in the
    checkpoint: a restarted query goes on with the one it began with.

    To report how many keys its state holds (``numRowsTotal``), a query looks every key up
    once more when it is written or dropped.  ``count_keys=False`` saves that.
    """
    usual = spark.conf.get(PARTITIONS_KEY)
    enough = max(LEAST_PARTITIONS, spark.sparkContext.defaultParallelism)
    counted = spark.conf.get(COUNT_KEYS_KEY, None)
    spark.conf.set(PARTITIONS_KEY, str(min(int(usual), enough)))
    if counted is None and not count_keys:
        spark.conf.set(COUNT_KEYS_KEY, "false")
    try:
        return writer.start()
    finally:
        spark.conf.set(PARTITIONS_KEY, usual)
        if counted is None:
            spark.conf.unset(COUNT_KEYS_KEY)


def fan_out(
    stream: DataFrame,
    checkpoint: str,
    changelog: str | None = None,
    reports: ReportSink | None = None,
    console: bool = True,
    render=None,
    trigger=None,
    output_mode: str = "update",
    query_name: str | None = None,
) -> StreamingQuery:
    """Write each micro-batch once to every enabled sink.

    The batch is persisted, written to the changelog (partition
    ``batch_id=N``, which appears whole or not at all),
    rendered to report messages for the report sink and the console, then
    unpersisted.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if changelog:
                write_batch_once(batch, f"{changelog}/batch_id={batch_id}")
            if reports is not None or console:
                msgs = render(batch) if render else batch
                if reports is not None:
                    _write_report_batch(msgs, reports, batch_id)
                if console:
                    print_values(msgs)
        finally:
            batch.unpersist()

    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.foreachBatch(write_batch).trigger(**_trigger_kwargs(trigger))
    return start_query(stream.sparkSession, writer, count_keys=False)


def count_updates(
    counts: DataFrame,
    changelog: str,
    checkpoint: str,
    trigger=None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Keep the revisions of a running count as a changelog table.

    Every micro-batch's changed rows land in ``<changelog>/batch_id=N``;
    ``latest_counts`` reads the current table back.
    """
    return fan_out(
        counts, checkpoint, changelog=changelog, console=False, trigger=trigger, output_mode=output_mode
    )


def write_batch_once(df: DataFrame, path: str, format: str = "parquet", partition_by=(), **options) -> bool:
    """Write one micro-batch's rows so that ``path`` holds them exactly once.

    The rows are written beside ``path``, under a name that readers skip, and take
    its place when they are complete.  What an interrupted attempt left there is set
    aside under such a name too; nothing is deleted.  A batch that already committed
    is left as it is.  Returns whether rows were written.
    """
    spark = df.sparkSession
    target, fs = _hadoop_fs(spark, path)
    of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    if fs.exists(of(target, "_SUCCESS")):
        return False
    fresh = of(target.getParent(), f"_attempt-{uuid.uuid4().hex}")
    df.write.format(format).partitionBy(*partition_by).options(**options).save(fresh.toString())
    if fs.exists(target):
        fs.rename(target, of(target.getParent(), f"_partial-{uuid.uuid4().hex}"))
    if not fs.rename(fresh, target):
        raise OSError(f"could not commit batch to {path}")
    return True


def append_batch(df: DataFrame, path: str) -> None:
    """Add a micro-batch to a folder that a running stream may be reading.

    A repeated batch adds its frames again, which changes no distinct count.
    """
    target, fs = _hadoop_fs(df.sparkSession, path)
    if not fs.exists(df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(target, "_SUCCESS")):
        df.write.mode("append").parquet(path)


def compact_changelog(changelog: DataFrame, keys, path: str) -> None:
    """Write the current rows of a long changelog to the new folder ``path``.

    Each key keeps its latest revision with its batch id, in few files, so
    ``latest_counts`` over the result and later batches gives the same values.
    """
    keys = list(keys)
    others = [c for c in changelog.columns if c not in keys]
    last = changelog.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch_id").alias("_row"))
    last.select(*keys, "_row.*").write.mode("errorifexists").parquet(path)


def _write_report_batch(msgs: DataFrame, sink: ReportSink, batch_id: int) -> None:
    kv = msgs.select("key", "value")
    if sink.format == "kafka":
        opts = {"kafka.bootstrap.servers": "localhost:9092"}
        opts.update(sink.options)
        kv.write.format("kafka").options(**opts).save()
    else:
        write_batch_once(kv, f"{sink.path}/batch_id={batch_id}", sink.format, **sink.options)


def decoded_stream(
    messages: DataFrame,
    folder: str,
    trigger: dict,
    on_malformed: str = "reject",
    decode_once: bool = True,
) -> tuple[DataFrame, list[StreamingQuery]]:
    """Decoded messages as a stream: ids, ``uid``, ``ts``, ``reject_reason``,
    and the raw ``key``/``value`` for rejected messages only.

    With ``decode_once`` a query writes them through the exactly-once file
    sink to ``<folder>/decoded`` and the returned stream reads that table, so
    several downstream queries share one JSON parse; otherwise the returned
    stream decodes the source itself.
    """
    spark = messages.sparkSession
    decoded = FR.decode_frames(messages, on_malformed=on_malformed)
    rejected = F.col("reject_reason").isNotNull()
    narrow = decoded.select(
        *[c for c in decoded.columns if c not in ("key", "value")],
        *[F.when(rejected, F.col(c)).alias(c) for c in ("key", "value") if c in decoded.columns],
    )
    if not decode_once:
        return narrow, []
    path = f"{folder}/decoded"
    _make_folder(spark, path)
    query = (
        narrow.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", f"{folder}/checkpoint-decode")
        .trigger(**trigger)
        .start()
    )
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
    return spark.readStream.schema(narrow.schema).parquet(path), [query]


def run_pipeline(
    messages: DataFrame,
    root: str,
    measure: str = "users",
    size="60 seconds",
    lateness=None,
    period: str | None = None,
    tz: str = "UTC",
    console: bool = True,
    report_topic: ReportSink | None = None,
    topic_enabled: bool = True,
    quarantine: bool = True,
    reset: bool = False,
    trigger=None,
    output_mode: str = "update",
    on_malformed: str = "reject",
    decode_once: bool | None = None,
    late_periods: int | None = None,
) -> PipelineRun:
    """Start the counting job over a stream of messages.

    ``lateness`` (a duration) bounds how late frames of a window may come; with
    ``period``, ``late_periods`` keeps that many earlier periods open instead.

    ``measure`` is ``"users"`` (distinct users, the default) or ``"frames"``
    (distinct (uid, second) pairs).  With ``period`` set ('day', 'week',
    'month', 'year') users are counted per calendar period instead of per
    window.  Reports go to the console and to ``report_topic`` (a folder
    under the run folder by default), each switchable.  Rejected messages
    go to a Parquet quarantine folder with their reason.  A job with a lateness bound remembers
    them for ``REPEATS_WITHIN`` after their arrival to leave out repeats, other jobs for good.

    With ``decode_once`` (the default when there is no lateness bound)
    messages are decoded once: a first query writes them, narrowed to ids,
    ``uid``, ``ts`` and the reason (raw text only for rejects), through the
    exactly-once file sink to ``<run>/decoded``, and the counting and
    quarantine queries stream from that table.  Final counts are the same
    either way, but the counting query then sees the decoded table's
    batches, not the source's; with a lateness bound, what is dropped
    depends on those batches, so that case decodes in each query instead
    and follows the source's micro-batches.  With an ``availableNow``
    trigger the decode runs to the end before the others start.
    """
    if period is not None and lateness is not None:
        raise ValueError("a period takes late_periods, not lateness")
    if period is None and late_periods is not None:
        raise ValueError("late_periods needs a period")
    spark = messages.sparkSession
    _use_rocksdb(spark)
    folder = run_folder(spark, root, reset)
    trig = _trigger_kwargs(trigger)
    bounded = lateness is not None or late_periods is not None
    if decode_once is None:
        decode_once = not bounded
    stream, queries = decoded_stream(messages, folder, trig, on_malformed, decode_once)
    rejected = F.col("reject_reason").isNotNull()
    quarantine_path = None
    if quarantine:
        quarantine_path = f"{folder}/quarantine"
        ids = [c for c in FR.MESSAGE_ID if c in stream.columns]
        rejects = stream.filter(rejected)
        if ids and bounded and "timestamp" in stream.columns:
            rejects = rejects.withWatermark("timestamp", REPEATS_WITHIN).dropDuplicatesWithinWatermark(ids)
        elif ids:
            rejects = rejects.dropDuplicates(ids)
        writer = (
            rejects.writeStream.format("parquet")
            .option("path", quarantine_path)
            .option("checkpointLocation", f"{folder}/checkpoint-quarantine")
            .trigger(**trig)
        )
        queries.append(start_query(spark, writer, count_keys=False))
    frames = stream.filter(~rejected).drop("reject_reason", "key", "value")
    if period is None:
        counts = stream_window_counts(frames, measure, size, lateness)
        render = R.render_report
    else:
        counts = stream_period_counts(frames, period, tz, late_periods)
        render = _render_period
    if topic_enabled and report_topic is None:
        report_topic = ReportSink("parquet", f"{folder}/reports")
    if not topic_enabled:
        report_topic = None
    changelog = f"{folder}/changelog"
    queries.append(
        fan_out(
            counts,
            f"{folder}/checkpoint-counts",
            changelog=changelog,
            reports=report_topic,
            console=console,
            render=render,
            trigger=trigger,
            output_mode=output_mode,
        )
    )
    return PipelineRun(folder, changelog, quarantine_path, report_topic, queries)


def _render_period(counts: DataFrame) -> DataFrame:
    return counts.select(
        F.format_string("[Users@%s]", F.col("period_start").cast("string")).alias("key"),
        F.to_json(F.struct(F.col("period_start").cast("string").alias("Period"), "users")).alias("value"),
    )


def read_changelog(spark: SparkSession, run: PipelineRun) -> DataFrame:
    return spark.read.parquet(run.changelog)


def read_reports(spark: SparkSession, run: PipelineRun) -> DataFrame:
    """Report messages of a run as sent, with the batch that sent them."""
    if run.reports is None or run.reports.format == "kafka":
        raise ValueError("reports of this run were not written to a folder")
    return spark.read.format(run.reports.format).load(run.reports.path)


def run_log_folder(
    spark: SparkSession,
    folder: str,
    root: str,
    measure: str = "users",
    size="60 seconds",
    lateness=None,
    console: bool = True,
    report_topic: ReportSink | None = None,
    topic_enabled: bool = True,
    reset: bool = False,
    trigger=None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> PipelineRun:
    """Count distinct users per window over a folder of JSON-lines files as they appear.

    Each new file (plain or gzip) is read once, also across restarts (the
    file source records processed files in the checkpoint).  A first query
    numbers and decodes each micro-batch of lines once -- every file is read
    whole within one batch -- and writes the batch's decoded frames to
    ``<run>/decoded/batch-N`` and its rejected lines, with file, line number
    and reason, to ``<run>/quarantine/batch_id=N``.  The counting query
    streams from the decoded folder.

    A micro-batch takes all files that wait, or as many as one of the two limits allows (give
    only one).  Each batch costs a second or more whatever its size, so for many small files limit the bytes.
    """
    from window_uniques.operators.sequence import with_line_numbers
    from window_uniques.sources.lines import read_lines

    _use_rocksdb(spark)
    run = run_folder(spark, root, reset)
    trig = _trigger_kwargs(trigger)
    options = {}
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    if max_bytes_per_trigger:
        options["maxBytesPerTrigger"] = str(max_bytes_per_trigger)
    lines = read_lines(spark, folder, streaming=True, **options)
    decoded_path = f"{run}/decoded"
    _make_folder(spark, decoded_path)
    quarantine_path = f"{run}/quarantine"
    frame_schema = "file_path STRING, line_no BIGINT, uid STRING, ts BIGINT"

    def decode_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = FR.decode_frames(with_line_numbers(batch)).persist()
        try:
            write_batch_once(
                decoded.filter(F.col("reject_reason").isNotNull()).select(
                    "file_path", "line_no", "value", "reject_reason"
                ),
                f"{quarantine_path}/batch_id={batch_id}",
            )
            append_batch(
                decoded.filter(F.col("reject_reason").isNull()).select("file_path", "line_no", "uid", "ts"),
                f"{decoded_path}/batch-{batch_id}",
            )
        finally:
            decoded.unpersist()

    q_decode = start_query(
        spark,
        lines.writeStream.option("checkpointLocation", f"{run}/checkpoint-decode")
        .foreachBatch(decode_batch)
        .trigger(**trig),
    )
    if trig.get("availableNow") or trig.get("once"):
        q_decode.awaitTermination()
    frames = (
        spark.readStream.schema(frame_schema)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .parquet(decoded_path)
    )
    counts = stream_window_counts(frames, measure, size, lateness)
    if topic_enabled and report_topic is None:
        report_topic = ReportSink("parquet", f"{run}/reports")
    if not topic_enabled:
        report_topic = None
    changelog = f"{run}/changelog"
    q_counts = fan_out(
        counts,
        f"{run}/checkpoint-counts",
        changelog=changelog,
        reports=report_topic,
        console=console,
        render=R.render_report,
        trigger=trigger,
    )
    return PipelineRun(run, changelog, quarantine_path, report_topic, [q_decode, q_counts])


def dropped_by_watermark(run: PipelineRun) -> int:
    """Rows the lateness bound dropped, summed over the recorded progress of a run.

    With a lateness bound, one frame with a far-future ``ts`` (valid up to
    the year 9999) moves the watermark forward and later on-time frames are
    dropped; this count is how that shows up.
    """
    total = 0
    for q in run.queries:
        for progress in q.recentProgress:
            for op in progress.get("stateOperators", []) if isinstance(progress, dict) else progress.stateOperators:
                n = op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) else op.numRowsDroppedByWatermark
                total += int(n or 0)
    return total


def run_report_reader(
    reports: DataFrame,
    root: str,
    reset: bool = False,
    trigger=None,
) -> PipelineRun:
    """Read a report topic (earlier counting system) and keep its current counts.

    Each usable report revision is upserted into the running state of its
    window -- the revision with the highest (timestamp, offset) wins -- and
    every changed window is written to the changelog; ``latest_rows`` on
    the changelog gives the current table (users, label, revisions).  Unusable messages (bad key or
    value) go to ``<run>/quarantine`` with their defect.
    """
    spark = reports.sparkSession
    _use_rocksdb(spark)
    folder = run_folder(spark, root, reset)
    parsed = R.parse_reports(reports)
    quarantine = (
        parsed.filter(F.col("defect").isNotNull())
        .select("topic", "partition", "offset", "key", "value", "timestamp", "defect")
        .writeStream.format("parquet")
        .option("path", f"{folder}/quarantine")
        .option("checkpointLocation", f"{folder}/checkpoint-quarantine")
        .trigger(**_trigger_kwargs(trigger))
        .start()
    )
    usable = parsed.filter(F.col("defect").isNull()).dropDuplicates(["topic", "partition", "offset"])
    current = usable.groupBy("window_start", "window_end").agg(
        F.max(F.struct("timestamp", "offset", "users", "label")).alias("_l"),
        F.count(F.lit(1)).alias("revisions"),
    ).select("window_start", "window_end", "_l.users", "_l.label", "revisions")
    changelog = f"{folder}/changelog"
    counts = fan_out(
        current, f"{folder}/checkpoint-counts", changelog=changelog, console=False, trigger=trigger
    )
    return PipelineRun(folder, changelog, f"{folder}/quarantine", None, [quarantine, counts])

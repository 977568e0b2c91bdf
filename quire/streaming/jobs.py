"""Structured Streaming jobs that keep the batch results current as data arrives.

Every job writes through ``foreachBatch`` into a folder partitioned by batch
id, overwriting that batch's partition: a batch replayed after a failure
rewrites the same rows, so sinks are exactly once. Aggregates run in update
mode and write absolute totals, so the current value of a key is the row of
the highest batch id -- replays never double count. Every ``MERGE_EVERY`` batches
the current values are written as one table, so a reader opens that and the few
batches since, however long a stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quire.operators.changes import blank_profiles
from quire.operators.posts import published_posts
from quire.operators.traffic import distinct_events, weight
from quire.operators.validation import validate_submissions
from quire.sources.snapshots import read_if_there
from quire.sources.tables import SCHEMAS

BATCH = "batch_id"
MERGE_EVERY = 20
# Keeps state on disk: the seen ids of a long log outgrow an executor's memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_table(spark: SparkSession, root: str, table: str, max_files: int | None = None) -> DataFrame:
    """A table (one file or a folder of files) as a file stream under its schema."""
    # A one-character glob class lets the file source accept a single file too.
    path = f"{root.rstrip('/')}/{table[:-1]}[{table[-1]}].parquet"
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{out.rstrip('/')}/{BATCH}={batch_id}")


def _start(df: DataFrame, sink, checkpoint: str, mode: str, available_now: bool, name: str | None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    conf, key = df.sparkSession.conf, "spark.sql.streaming.stateStore.providerClass"
    others = conf.get(key)
    conf.set(key, STATE_STORE)
    try:
        return w.start()  # takes the settings of this moment
    finally:
        conf.set(key, others)


def _write_totals(df: DataFrame, out: str, batch_id: int, keys: list[str]) -> None:
    _write_batch(df, f"{out}/changes", batch_id)
    if (batch_id + 1) % MERGE_EVERY == 0:
        _write_batch(latest_totals(df.sparkSession, out, keys, batch_id), f"{out}/merged", batch_id)


def latest_totals(spark: SparkSession, out: str, keys: list[str], last: int | None = None) -> DataFrame:
    """Current value per key: the row written by the highest batch id, up to ``last`` if given."""
    rows = spark.read.parquet(f"{out}/changes")
    if last is None:
        last = rows.agg(F.max(BATCH)).first()[0] or 0
    # Of a batch that is being merged just now, only the changes are there.
    merged = last // MERGE_EVERY * MERGE_EVERY - 1
    rows = rows.where((F.col(BATCH) > merged) & (F.col(BATCH) <= last))
    if merged >= 0:
        rows = rows.unionByName(spark.read.parquet(f"{out}/merged/{BATCH}={merged}").withColumn(BATCH, F.lit(merged)))
    values = F.struct(*[c for c in rows.columns if c not in (*keys, BATCH)])
    return rows.groupBy(*keys).agg(F.max_by(values, BATCH).alias("last")).select(*keys, "last.*")


def stream_post_views(
    events: DataFrame, out: str, checkpoint: str, available_now: bool = True, name: str | None = None
) -> StreamingQuery:
    """Running weighted hits per requested slug.

    Every event id counts once however late its copy arrives; the seen ids are
    kept in state.
    """
    totals = events.dropDuplicates(["event_id"]).groupBy("slug").agg(F.sum(weight()).alias("hits"))
    return _start(totals, lambda df, b: _write_totals(df, out, b, ["slug"]), checkpoint, "update", available_now, name)


def stream_post_views_deduped(
    events: DataFrame, out: str, checkpoint: str, within: str, available_now: bool = True, name: str | None = None
) -> StreamingQuery:
    """Weighted hits per requested slug and batch, without redeliveries received ``within`` an interval.

    Copies are dropped inside a batch and against the event ids that earlier
    batches wrote in that interval; every other event counts, however late. No
    state is kept: a batch reads only the ids within the interval.
    """
    spark = events.sparkSession
    received = "event_id long, received_at timestamp"

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = distinct_events(batch)
        if batch_id:
            earliest = new.agg(F.min("received_at")).first()[0]
            before = spark.read.schema(f"{received}, {BATCH} long").parquet(f"{out}/events").where(F.col(BATCH) < batch_id)
            if earliest is not None:
                before = before.where(F.col("received_at") >= F.lit(earliest) - F.expr(f"INTERVAL {within}"))
            before = before.select(F.col("event_id").alias("seen_id"), F.col("received_at").alias("seen_at"))
            near = F.col("received_at") <= F.col("seen_at") + F.expr(f"INTERVAL {within}")
            new = new.join(before, (F.col("event_id") == F.col("seen_id")) & near, "left_anti")
        new = new.persist()
        _write_batch(new.select("event_id", "received_at"), f"{out}/events", batch_id)
        _write_batch(new.groupBy("slug").agg(F.sum(weight()).alias("hits")), f"{out}/hits", batch_id)
        new.unpersist()

    return _start(events, sink, checkpoint, "append", available_now, name)


def _add_hits(posts: DataFrame, hits: DataFrame) -> DataFrame:
    pub = published_posts(posts).select("id", "slug", F.col("views").alias("views_before"))
    return pub.join(hits, "slug", "left").select(
        "id", "slug", "views_before", F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
        (F.col("views_before") + F.coalesce("hits", F.lit(0))).alias("views_after"),
    )


def post_views_result(spark: SparkSession, posts: DataFrame, out: str) -> DataFrame:
    """The view counters after the stream: stored views plus streamed hits."""
    return _add_hits(posts, latest_totals(spark, out, ["slug"]))


def deduped_views_result(spark: SparkSession, posts: DataFrame, out: str) -> DataFrame:
    """The same for hits that were written batch by batch."""
    return _add_hits(posts, spark.read.parquet(f"{out}/hits").groupBy("slug").agg(F.sum("hits").alias("hits")))


def stream_daily_post_traffic(
    events: DataFrame, out: str, checkpoint: str, available_now: bool = True, name: str | None = None
) -> StreamingQuery:
    """Daily distinct events and weighted hits per requested slug; late events update their day."""
    daily = (
        events.dropDuplicates(["event_id"])
        .groupBy("slug", F.to_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("events"), F.sum(weight()).alias("hits"))
    )
    return _start(daily, lambda df, b: _write_totals(df, out, b, ["slug", "day"]), checkpoint, "update", available_now, name)


def daily_traffic_result(spark: SparkSession, posts: DataFrame, out: str) -> DataFrame:
    pub = published_posts(posts).select("id", "slug")
    return pub.join(latest_totals(spark, out, ["slug", "day"]), "slug").select("id", "day", "events", "hits")


def _last_id(table: DataFrame, folder: str) -> int:
    """The table's highest id when the stream first started, kept for its restarts."""
    reader = table.sparkSession.read.format("parquet").schema("id long")
    kept = read_if_there(reader, f"{folder}/last")
    if kept is None or kept.isEmpty():
        table.agg(F.coalesce(F.max("id"), F.lit(0)).alias("id")).write.mode("overwrite").parquet(f"{folder}/last")
        kept = reader.load(f"{folder}/last")
    return kept.first()[0]


def stream_comment_submissions(
    submissions: DataFrame, posts: DataFrame, comments: DataFrame, out: str, checkpoint: str,
    available_now: bool = True, name: str | None = None,
) -> StreamingQuery:
    """Validate submissions as they arrive; append comments and rejects exactly once.

    New comment ids are the maximum at the first start plus the submission's seq,
    so a replayed batch produces the same ids.
    """
    top = _last_id(comments, f"{out}/first_run")

    def sink(batch: DataFrame, batch_id: int) -> None:
        judged = validate_submissions(batch, posts).persist()
        _write_batch(judged.drop("ts", "slug"), f"{out}/judged", batch_id)
        accepted = judged.where("accepted").select(
            (F.lit(top) + F.col("seq")).alias("id"), "post_id", "name", "email", "content",
            F.col("ts").alias("created_at"), F.lit(True).alias("active"),
        )
        _write_batch(accepted, f"{out}/comments", batch_id)
        _write_batch(judged.where(~F.col("accepted")).select("seq", "ts", "slug", "name", "email", "content", "errors"),
                     f"{out}/rejects", batch_id)
        judged.unpersist()

    return _start(submissions, sink, checkpoint, "append", available_now, name)


def submissions_result(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/judged").select("seq", "accepted", "post_id", "name", "email", "content", "errors")


def stream_profiles(
    users: DataFrame, profiles: DataFrame, out: str, checkpoint: str, available_now: bool = True, name: str | None = None
) -> StreamingQuery:
    """Create one blank profile per arriving user who has none, never twice.

    A batch skips users holding a stored profile or one written by an earlier
    batch; reading only earlier batches keeps a replay identical.
    """
    top = _last_id(profiles, f"{out}/_first_run")
    spark = profiles.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        have = profiles.select("user_id")
        if batch_id:
            made = spark.read.schema(f"user_id long, {BATCH} long").parquet(out).where(F.col(BATCH) < batch_id)
            have = have.unionByName(made.select("user_id"))
        new = blank_profiles(batch, have.select("user_id"))
        _write_batch(new.withColumn("id", F.lit(top) + F.col("user_id")), out, batch_id)

    return _start(users, sink, checkpoint, "append", available_now, name)


def profiles_result(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select("user_id", "bio", "avatar", "website", "twitter", "github", "linkedin")

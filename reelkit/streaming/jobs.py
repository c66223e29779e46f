"""Structured Streaming jobs that keep per-movie and per-tag results current.

Each job reads events as a stream from a folder of files (new files are new events),
keeps its running state in the checkpoint folder, and records results per micro-batch:

* keyed aggregates (mean rating, daily counts, tag counts) run in ``update`` mode;
  each micro-batch writes its changed keys to ``changes/batch=<id>``.  A replayed
  micro-batch (after a stop between the write and the checkpoint commit) overwrites
  its own folder, so nothing is counted twice, and a reader takes every key's row
  from the highest batch holding it.
* labels, whose threshold moves with every batch, run in ``complete`` mode; each
  micro-batch writes a full snapshot and then a commit marker naming it.
* the run report drops repeated ``(experiment_id, run)`` records with streaming
  de-duplication and appends new rows through the file sink, which commits exactly
  once per micro-batch.

``trigger(availableNow=True)`` processes what is there and stops, so the same job
serves a scheduled catch-up run and a test; a long-running deployment uses a
processing-time trigger instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from reelkit.functions.text import normalize_tag
from reelkit.functions.time import day_label, epoch_day
from reelkit.operators import labels as lb
from reelkit.operators.ranking import global_row_number
from reelkit.operators.reports import at_best
from reelkit.session import shuffle_partitions
from reelkit.sources.runlog import RUN_KEY
from reelkit.sources.tables import is_missing_path

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)
TAGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]
)


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None):
    """A stream of Parquet files in ``path``, oldest first."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


_STATE = "spark.sql.streaming.stateStore"
#: State on disk, saved as changes, without a lookup per write that only counts rows.
STATE_SETTINGS = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.trackTotalNumberOfRows": "false",
}
_PARTITIONS = "spark.sql.shuffle.partitions"
#: Parts of a new stream's state for each core, and their least number.
STATE_PARTS_A_CORE = 3
LEAST_STATE_PARTS = 24


def state_partitions(spark: SparkSession) -> int:
    """Parts for the state of a new stream: the session's shuffle partitions, but only a few for each core.

    Every micro-batch opens and saves all parts, those without new rows too, and Spark does not merge
    small ones in a stream.  The state is on disk, so a part may be large.
    """
    return min(shuffle_partitions(spark), max(LEAST_STATE_PARTS, STATE_PARTS_A_CORE * spark.sparkContext.defaultParallelism))


def _run(spark: SparkSession, writer) -> None:
    """Process what is there and stop, with the state in RocksDB unless the session names a store.

    Spark's default store holds all state in memory and copies it for every micro-batch.  A started
    query keeps the settings it began with, so the session's own are put back at once.  A resumed
    stream keeps the number of state partitions in its checkpoint.
    """
    settings = {k: v for k, v in STATE_SETTINGS.items() if spark.conf.get(k, None) is None}
    settings[_PARTITIONS] = str(state_partitions(spark))
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---- keyed change log -------------------------------------------------------------------


def _write_changes(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/changes/batch={batch_id}")

    return write


def latest_by_key(spark: SparkSession, out_dir: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """Each key's row from the highest micro-batch that changed it."""
    try:
        changes = spark.read.parquet(f"{out_dir}/changes")
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], schema)
    values = [c for c in changes.columns if c not in keys and c != "batch"]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])


def update_movie_rating_stats(
    spark: SparkSession, ratings_dir: str, out_dir: str, checkpoint: str, files_per_trigger: int | None = None
) -> None:
    """Keep rating count and sum per movie current; no row is dropped for arriving late."""
    events = read_stream(spark, ratings_dir, RATINGS_SCHEMA, files_per_trigger)
    agg = lb.usable_ratings(events).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum")
    )
    _run(
        spark,
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_changes(out_dir))
    )


def movie_rating_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """``movie_id, ratings, mean_rating`` as of the last processed micro-batch."""
    schema = T.StructType(
        [T.StructField("movie_id", T.LongType()), T.StructField("ratings", T.LongType()), T.StructField("rating_sum", T.DoubleType())]
    )
    latest = latest_by_key(spark, out_dir, ["movie_id"], schema)
    return latest.select("movie_id", "ratings", (F.col("rating_sum") / F.col("ratings")).alias("mean_rating"))


def update_daily_interactions(
    spark: SparkSession,
    ratings_dir: str,
    tags_dir: str,
    out_dir: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> None:
    """Keep events per movie and UTC day current from the rating and tag streams.

    A late event adds to its own day, however late: every (movie, day) count stays in state.
    """
    cols = ["movie_id", "ts"]
    events = read_stream(spark, ratings_dir, RATINGS_SCHEMA, files_per_trigger).select(*cols).unionByName(
        read_stream(spark, tags_dir, TAGS_SCHEMA, files_per_trigger).select(*cols)
    )
    events = events.where(F.col("movie_id").isNotNull() & F.col("ts").isNotNull())
    agg = events.groupBy("movie_id", epoch_day("ts").alias("day_number")).agg(F.count(F.lit(1)).alias("events"))
    _run(
        spark,
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_changes(out_dir))
    )


def daily_interactions(spark: SparkSession, out_dir: str) -> DataFrame:
    """``movie_id, day, events`` as of the last processed micro-batch."""
    schema = T.StructType(
        [T.StructField("movie_id", T.LongType()), T.StructField("day_number", T.IntegerType()), T.StructField("events", T.LongType())]
    )
    latest = latest_by_key(spark, out_dir, ["movie_id", "day_number"], schema)
    return latest.select("movie_id", day_label("day_number", is_day=True).alias("day"), "events")


def update_tag_frequency(
    spark: SparkSession, tags_dir: str, out_dir: str, checkpoint: str, files_per_trigger: int | None = None
) -> None:
    """Keep the event count per normalised tag current."""
    events = read_stream(spark, tags_dir, TAGS_SCHEMA, files_per_trigger)
    agg = events.groupBy(normalize_tag(F.col("tag")).alias("tag")).agg(F.count("movie_id").alias("events"))
    _run(
        spark,
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_changes(out_dir))
    )


def tag_frequency(spark: SparkSession, out_dir: str) -> DataFrame:
    """``tag, events, rank``: rank 1 is the most frequent, ties by tag ascending."""
    schema = T.StructType([T.StructField("tag", T.StringType()), T.StructField("events", T.LongType())])
    latest = latest_by_key(spark, out_dir, ["tag"], schema)
    ranked = global_row_number(latest, [F.desc("events"), F.asc("tag")], output="rank")
    return ranked.select("tag", "events", (F.col("rank") + 1).alias("rank"))


# ---- labels -------------------------------------------------------------------------------


def update_labelled_movies(
    spark: SparkSession,
    movies: DataFrame,
    ratings_dir: str,
    out_dir: str,
    checkpoint: str,
    files_per_trigger: int | None = None,
) -> None:
    """Re-label every catalogue movie after each micro-batch of ratings.

    The running per-movie counts and sums live in the streaming state; each
    micro-batch receives all of them (complete mode), recomputes the threshold over
    every rated movie, joins the static catalogue and writes a labelled snapshot,
    then a marker that commits it.
    """
    catalogue = lb.catalogue(movies).select("movie_id")
    events = read_stream(spark, ratings_dir, RATINGS_SCHEMA, files_per_trigger)
    agg = lb.usable_ratings(events).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("rating_sum")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read twice below; computing it again would also commit the state again
        means = batch.select("movie_id", (F.col("rating_sum") / F.col("ratings")).alias("mean_rating"))
        threshold = means.agg(F.avg("mean_rating")).scalar()
        labelled = (
            catalogue.join(means, "movie_id")
            .withColumn("threshold", threshold)
            .select("movie_id", "mean_rating", lb.above_threshold().alias("label"), "threshold")
        )
        labelled.write.mode("overwrite").parquet(f"{out_dir}/snapshots/batch={batch_id}")
        batch.unpersist()
        spark.createDataFrame([(batch_id,)], "batch long").write.mode("append").json(f"{out_dir}/committed")

    _run(spark, agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write))


def labelled_movies(spark: SparkSession, out_dir: str) -> DataFrame:
    """The labelled snapshot of the last committed micro-batch."""
    last = spark.read.schema("batch long").json(f"{out_dir}/committed").agg(F.max("batch")).first()[0]
    return spark.read.parquet(f"{out_dir}/snapshots/batch={last}")


# ---- run report ---------------------------------------------------------------------------


def update_run_report(
    spark: SparkSession, log_dir: str, schema: T.StructType, out_dir: str, checkpoint: str, files_per_trigger=None
) -> None:
    """Append one report row per new run; repeated records are dropped across batches."""
    records = read_stream(spark, log_dir, schema, files_per_trigger)
    report = records.dropDuplicates(list(RUN_KEY)).select(
        *RUN_KEY,
        "test_acc",
        "test_recall",
        "test_precision",
        at_best("validation_acc").alias("validation_acc"),
        at_best("train_acc").alias("train_acc"),
    )
    _run(
        spark,
        report.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
    )


def run_report(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir)

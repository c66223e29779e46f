"""The JSON run log of tree experiments: one nested record per run.

A run log folder holds JSON records.  Each record carries the experiment id, the run
number, the options (``params``), the five-fold score arrays, the holdout metrics
and the non-zero feature importances of the chosen tree.  Appends go through
:func:`append_runs`, which never writes a run twice, so a restarted writer can
replay a batch safely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from reelkit.sources.tables import is_missing_path

RUN_KEY = ("experiment_id", "run")
#: Each folder of a log holds so many experiment ids.  Every read and append lists all folders on the driver.
EXPERIMENTS_A_FOLDER = 1000
FOLDER = "experiments"

_METRIC_ARRAYS = (
    "validation_acc",
    "validation_recall",
    "validation_precision",
    "train_acc",
    "train_recall",
    "train_precision",
)
_TEST_METRICS = ("test_acc", "test_recall", "test_precision")


def _fields(params_type, importance_type) -> list[T.StructField]:
    return (
        [
            T.StructField("experiment_id", T.LongType()),
            T.StructField("run", T.IntegerType()),
            T.StructField("params", params_type),
            T.StructField("best_model_index", T.IntegerType()),
        ]
        + [T.StructField(name, T.ArrayType(T.DoubleType())) for name in _METRIC_ARRAYS]
        + [T.StructField(name, T.DoubleType()) for name in _TEST_METRICS]
        + [T.StructField("feature_importance", importance_type)]
    )


# Options and importances as JSON objects (name -> value).
RUN_LOG_SCHEMA = T.StructType(
    _fields(T.MapType(T.StringType(), T.StringType()), T.MapType(T.StringType(), T.DoubleType()))
)

# Options and importances as lists of name/value pairs, as stored in Parquet.
RUN_LOG_ENTRY_SCHEMA = T.StructType(
    _fields(
        T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])),
        T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.DoubleType())])),
    )
)


def entries_to_maps(df: DataFrame) -> DataFrame:
    """Turn ``params`` and ``feature_importance`` name/value lists into maps.

    Of a name listed more than once the last value stays, as in a JSON object.
    """
    out = df
    for name in ("params", "feature_importance"):
        if name in df.columns and isinstance(df.schema[name].dataType, T.ArrayType):
            out = out.withColumn(name, F.map_from_entries(_last_entries(F.col(name))))
    return out


def _last_entries(entries: Column) -> Column:
    """The name/value pairs whose name does not come again later in the list."""
    names = F.transform(entries, lambda e: e["name"])

    def is_last(entry: Column, place: Column) -> Column:
        later = F.slice(names, place + 2, F.size(names))
        return ~F.coalesce(F.array_contains(later, entry["name"]), F.lit(False))

    return F.filter(entries, is_last)


def param_value(df: DataFrame, name: str):
    """The text of option ``name`` in ``params``, whichever layout the log uses."""
    dtype = df.schema["params"].dataType
    if isinstance(dtype, T.MapType):
        return F.col("params")[name]
    return F.get(F.filter(F.col("params"), lambda p: p["name"] == F.lit(name)), F.lit(0))["value"]


def importance_entries(df: DataFrame, *keep: str) -> DataFrame:
    """One row per logged importance: ``keep`` columns plus ``feature`` and ``importance``."""
    dtype = df.schema["feature_importance"].dataType
    if isinstance(dtype, T.MapType):
        return df.select(*keep, F.explode("feature_importance").alias("feature", "importance"))
    return df.select(*keep, F.inline("feature_importance")).withColumnRenamed("name", "feature").withColumnRenamed(
        "value", "importance"
    )


def write_run_log(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write run records as JSON lines (one record per line), in folders of neighbouring experiments."""
    df.withColumn(FOLDER, _folder(F.col("experiment_id"))).write.mode(mode).partitionBy(FOLDER).json(path)


def _folder(experiment: Column) -> Column:
    return F.floor(experiment / EXPERIMENTS_A_FOLDER).cast("bigint")


def read_run_log(
    spark: SparkSession, path: str, *, schema: T.StructType = RUN_LOG_SCHEMA, multi_line: bool = False
) -> DataFrame:
    """Read a run log with an explicit nested schema.

    ``multi_line`` reads the single-document layout: one JSON array of records,
    possibly indented.  The default reads one record per line, which splits.
    """
    return spark.read.schema(schema).option("multiLine", multi_line).json(path).select(*schema.names)


def _existing_keys(spark: SparkSession, path: str, schema: T.StructType, first: int, last: int) -> DataFrame | None:
    """Keys of the log's runs whose experiment lies between two."""
    keys = T.StructType([schema[name] for name in RUN_KEY])
    try:
        log = spark.read.schema(keys).json(path)
        if FOLDER in log.columns:  # a log without records has no folders
            log = log.where(F.col(FOLDER).between(_folder(F.lit(first)), _folder(F.lit(last))))
        return log.where(F.col("experiment_id").between(first, last)).select(*RUN_KEY).distinct()
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None


def append_runs(spark: SparkSession, records: DataFrame, path: str, *, schema: T.StructType | None = None) -> int:
    """Append run records to the log folder, skipping runs the log already holds.

    A run's identity is ``(experiment_id, run)``.  Records of a batch that was
    partly or wholly written before a restart are filtered out against the keys
    already in the folder, and repeats inside the batch collapse to one, so the log
    never holds a run twice and never loses one.  Spark's file commit makes each
    append all-or-nothing.  Only folders that hold experiments in the batch's range are read.
    Returns the number of records written.
    """
    schema = schema or records.schema
    batch = records.dropDuplicates(list(RUN_KEY)).select(*schema.names)
    first, last = batch.agg(F.min("experiment_id"), F.max("experiment_id")).first()
    existing = None if first is None else _existing_keys(spark, path, schema, first, last)
    if existing is not None:
        batch = batch.join(existing, list(RUN_KEY), "left_anti")
    batch = batch.select(*schema.names).repartition(_folder(F.col("experiment_id"))).persist()
    try:
        written = batch.count()
        if written:
            write_run_log(batch, path, mode="append")
    finally:
        batch.unpersist()
    return written

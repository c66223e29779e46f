"""The feature table: one model-ready row per labelled movie.

Columns: ``movie_id, title, genres`` (normalised), ``mean_rating, label``, then with
tags ``tag_count``, then the activity profile (raw, or binned as ``max_bin`` and
``total_bin``), and ``features``: a map from feature name to value holding the sparse
encodings (``genre_<token>`` counts, ``term_<token>`` counts or ``hash_<bucket>``
weights).  Keeping sparse encodings in a map avoids pivoting hundreds of columns and
keeps the row narrow; :func:`feature_vectors` turns it into sparse vectors for training.

Every block is aggregated by ``movie_id`` before it is joined, so the joins meet
inputs that are already partitioned on the key.  Vocabularies, bin edges and the
label threshold are fitted on all movies before any split, as the experiment
defines them, so they see the test rows too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelkit.functions.text import normalize_category
from reelkit.functions.time import epoch_day
from reelkit.operators import activity as act
from reelkit.operators import binning, genres, labels
from reelkit.operators import tags as tg
from reelkit.operators.ranking import global_row_number
from reelkit.session import ensure_checkpoint_dir

CLIP_BOUND = 1e11
TERM_PREFIX = "term_"
HASH_PREFIX = "hash_"
RAW_ACTIVITY = ("max_day_interacts", "mean_day_interacts", "var_day_interacts", "total_interacts")
BINNED_ACTIVITY = ("max_bin", "total_bin")


@dataclass(frozen=True)
class FeatureOptions:
    """Options of the feature build, with the experiment's defaults."""

    with_tags: bool = False
    top_tags: int = 10
    hash_tags: bool = False
    bin_activity: bool = False
    quantile_bins: int = 10
    uniform_bins: int = 3
    hash_buckets: int = tg.HASH_BUCKETS


def _entries(df: DataFrame, name: Column, value: Column) -> DataFrame:
    return df.select("movie_id", name.alias("name"), value.cast("double").alias("value"))


def genre_entries(movies: DataFrame) -> DataFrame:
    """``movie_id, name, value`` genre token counts of the given movies."""
    counts = genres.genre_counts(movies)
    return _entries(counts, F.concat(F.lit(genres.GENRE_PREFIX), F.col("token")), F.col("n"))


def tag_blocks(tags: DataFrame, options: FeatureOptions) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Kept tag events per day, ``tag_count`` per movie and tag feature entries.

    The kept events (tags among the top N) are counted once by ``(movie_id, tag,
    day)`` and checkpointed; tag counts, token features and activity all read that
    summary instead of filtering the tag events again.
    """
    norm = tg.normalized_tag_events(tags)
    top = tg.top_tags(tg.tag_frequency(norm), options.top_tags)
    kept = tg.keep_top_tag_events(norm, top).where(F.col("movie_id").isNotNull())
    ensure_checkpoint_dir(tags.sparkSession)
    summary = (
        kept.groupBy("movie_id", "tag", epoch_day("ts").alias("day_number"))
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint(eager=True)
    )
    counts = summary.groupBy("movie_id").agg(F.sum("n").cast("bigint").alias("tag_count"))
    pairs = summary.groupBy("movie_id", "tag").agg(F.sum("n").cast("bigint").alias("n"))
    token_n = tg.token_counts(pairs)
    if options.hash_tags:
        vec = tg.hash_vectors(token_n, options.hash_buckets)
        entries = _entries(vec, F.concat(F.lit(HASH_PREFIX), F.col("bucket").cast("string")), F.col("value"))
    else:
        entries = _entries(token_n, F.concat(F.lit(TERM_PREFIX), F.col("token")), F.col("n"))
    tag_days = (
        summary.where(F.col("day_number").isNotNull())
        .groupBy("movie_id", "day_number")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )
    return tag_days, counts, entries


def activity_block(profile: DataFrame, options: FeatureOptions) -> DataFrame:
    """Activity per movie with events; binned edges are fitted over all such movies."""
    active = profile.where(F.col("total_interacts") > 0)
    if not options.bin_activity:
        return active.select("movie_id", *RAW_ACTIVITY)
    binned = binning.quantile_bins(active, "total_interacts", "total_bin", options.quantile_bins)
    binned = binning.uniform_bins(binned, {"max_day_interacts": "max_bin"}, options.uniform_bins)
    return binned.select("movie_id", *BINNED_ACTIVITY)


def feature_table(
    movies: DataFrame, ratings: DataFrame, tags: DataFrame, options: FeatureOptions = FeatureOptions()
) -> DataFrame:
    """Build the feature table (see the module docstring for its columns).

    The per-movie profile (mean rating and activity from one pass over the events)
    is checkpointed to the shared checkpoint folder: the label threshold, the bin
    edges and the joins then read that small table instead of scanning the events
    again, and a lost executor cannot force the scan to be redone.
    """
    cat = labels.catalogue(movies)
    entries = genre_entries(cat)
    tag_days = act.tag_day_counts(tags)
    tag_count = None
    if options.with_tags:
        tag_days, tag_count, tag_entries = tag_blocks(tags, options)
        entries = entries.unionByName(tag_entries)
    ensure_checkpoint_dir(movies.sparkSession)
    profile = act.movie_profile(ratings, tag_days).checkpoint(eager=True)
    labelled = labels.label_movies(cat, profile).drop("threshold")
    activity = activity_block(profile, options)
    feature_map = entries.groupBy("movie_id").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("features")
    )
    out = labelled.withColumn("genres", normalize_category(F.col("genres")))
    if tag_count is not None:
        out = out.join(tag_count, "movie_id", "left")
    out = out.join(activity, "movie_id", "left").join(feature_map, "movie_id", "left")
    activity_cols = BINNED_ACTIVITY if options.bin_activity else RAW_ACTIVITY
    numeric = (["tag_count"] if tag_count is not None else []) + list(activity_cols)
    empty = F.create_map().cast(T.MapType(T.StringType(), T.DoubleType()))
    return out.select(
        "movie_id",
        "title",
        "genres",
        "mean_rating",
        "label",
        *[F.coalesce(F.col(c), F.lit(0)).cast(_numeric_type(c)).alias(c) for c in numeric],
        F.coalesce(F.col("features"), empty).alias("features"),
    )


def _numeric_type(column: str) -> str:
    if column in BINNED_ACTIVITY:
        return "int"
    return "double" if column.startswith(("mean_", "var_")) else "bigint"


def numeric_feature_columns(ft: DataFrame) -> list[str]:
    """Scalar feature columns of a feature table, in model order."""
    order = ["tag_count", *RAW_ACTIVITY, *BINNED_ACTIVITY]
    return [c for c in order if c in ft.columns]


def _name_sort_key(name: str):
    if name.startswith(HASH_PREFIX):
        return (1, int(name[len(HASH_PREFIX):]), "")
    if name.startswith(TERM_PREFIX):
        return (0, 0, name)
    return (2, 0, name)


def feature_names(ft: DataFrame) -> list[str]:
    """Ordered feature names: ``tag_count``, tag features, genre features, activity.

    The map keys are collected once; their number is bounded by the vocabularies
    (genre tokens, tokens of the top tags, or the hash buckets), not by the rows.
    """
    keys = [r[0] for r in ft.select(F.explode(F.map_keys("features"))).distinct().collect()]
    sparse = sorted(keys, key=_name_sort_key)
    scalar = numeric_feature_columns(ft)
    head = [c for c in scalar if c == "tag_count"]
    tail = [c for c in scalar if c != "tag_count"]
    return head + sparse + tail


def clip_value(v: Column) -> Column:
    """Missing or NaN as 0, then clamped to ±1e11."""
    filled = F.coalesce(F.nanvl(v, F.lit(0.0)), F.lit(0.0))
    return F.least(F.greatest(filled, F.lit(-CLIP_BOUND)), F.lit(CLIP_BOUND))


def vocabulary(ft: DataFrame) -> DataFrame:
    """``key, position``: the map features of a written feature table in vector order.

    Tag tokens come first, then hash buckets by number, then genres.  The numbering stays
    distributed, so neither a plan nor the driver grows with the words.
    """
    name = F.col("key")
    block = F.when(name.startswith(TERM_PREFIX), 0).when(name.startswith(HASH_PREFIX), 1).otherwise(2)
    bucket = F.when(name.startswith(HASH_PREFIX), F.substring_index(name, "_", -1).cast("int"))
    return global_row_number(ft.select(F.explode(F.map_keys("features")).alias("key")).distinct(), [block, bucket, name])


def feature_matrix(ft: DataFrame, words: DataFrame | None = None) -> DataFrame:
    """Long form ``movie_id, feature_index, feature, value, label``; non-zero values only.

    Indices follow the order of :func:`feature_names`: ``tag_count``, the ``words`` (default: the
    table's own :func:`vocabulary`), then the activity columns.  Other words are left out.
    """
    words = vocabulary(ft) if words is None else words
    scalar = numeric_feature_columns(ft)
    own = F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("double").alias("value")) for c in scalar])
    entries = ft.select("movie_id", "label", F.inline(F.concat(F.map_entries("features"), own)))
    name = F.col("key")
    place = F.col("position") + int("tag_count" in scalar)
    size = F.coalesce(words.agg(F.count(F.lit(1))).scalar(), F.lit(0))
    for i, column in enumerate(scalar):
        place = F.when(name == column, F.lit(0) if column == "tag_count" else size + i).otherwise(place)
    return (
        entries.join(words, "key", "left")
        .select("movie_id", place.cast("int").alias("feature_index"), name.alias("feature"), clip_value(F.col("value")).alias("value"), "label")
        .where((F.col("value") != 0) & F.col("feature_index").isNotNull())
    )


def feature_vectors(ft: DataFrame, words: DataFrame, path: str, *keep: str) -> DataFrame:
    """Write a feature table as sparse vectors and read it back.

    Columns: ``movie_id``, ``label``, those in ``keep``, ``vector`` for MLlib, and ``entries``: the
    same non-zero values by feature index, for expressions.
    """
    from pyspark.ml.linalg import VectorUDT

    size = words.count() + len(numeric_feature_columns(ft))
    cells = feature_matrix(ft, words).groupBy("movie_id").agg(F.sort_array(F.collect_list(F.struct("feature_index", "value"))).alias("cells"))
    cell = F.coalesce("cells", F.array().cast("array<struct<feature_index: int, value: double>>"))
    # The stored form of a sparse vector: kind 0, length, and the places and values of its entries.
    parts = {"type": F.lit(0).cast("tinyint"), "size": F.lit(size), "indices": cell["feature_index"], "values": cell["value"]}
    rows = ft.select("movie_id", "label", *keep).join(cells, "movie_id", "left").select(
        "movie_id", "label", *keep, F.struct(*[c.alias(name) for name, c in parts.items()]).alias("vector"), F.map_from_entries(cell).alias("entries")
    )
    rows.write.parquet(path)
    stored = [T.StructField(f.name, VectorUDT() if f.name == "vector" else f.dataType) for f in rows.schema]
    # MLlib would otherwise run a job per fit to find the length.
    vector = F.col("vector").alias("vector", metadata={"ml_attr": {"num_attrs": size}})
    return ft.sparkSession.read.schema(T.StructType(stored)).parquet(path).withColumn("vector", vector)


def wide_feature_table(ft: DataFrame, names: list[str]) -> DataFrame:
    """One column per feature name (the wide model-input shape), missing as 0.

    The map already groups features per movie, so this is a projection, not a pivot
    shuffle.
    """
    scalar = set(numeric_feature_columns(ft))
    cols = [F.coalesce(F.col("features")[n], F.lit(0.0)).alias(n) for n in names if n not in scalar]
    return ft.select("movie_id", "title", "genres", "mean_rating", "label", *numeric_feature_columns(ft), *cols)

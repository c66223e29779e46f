"""From raw files to an experiment, and run-log records with odd positions and options."""

from __future__ import annotations

import csv

import pytest

from reelkit.operators import reports
from reelkit.plans import catalogue
from reelkit.sources import tables
from reelkit.sources.csv import read_csv
from reelkit.sources.ingest import ingest_catalogue
from reelkit.sources.runlog import RUN_LOG_ENTRY_SCHEMA, RUN_LOG_SCHEMA, append_runs, entries_to_maps, read_run_log

TITLE, TAG = 'Made up, "quoted"\nover two lines', 'a, "b"\nc'


def _write(path, header, rows):
    with open(path, "w", newline="") as out:
        csv.writer(out).writerows([header, *rows])


@pytest.fixture
def files(tmp_path):
    # Made-up catalogue: dramas are rated high, comedies low.
    genres = ["Drama" if i % 2 else "Comedy" for i in range(80)]
    _write(tmp_path / "movies.csv", ["movieId", "title", "genres"], [(i, TITLE, g) for i, g in enumerate(genres)])
    _write(tmp_path / "ratings.csv", ["userId", "movieId", "rating", "timestamp"], [(1, i, 4.5 if i % 2 else 1.5, i) for i in range(80)])
    _write(tmp_path / "tags.csv", ["userId", "movieId", "tag", "timestamp"], [(1, i, TAG, i) for i in range(80)])
    return str(tmp_path)


def test_a_large_file_of_numbers_is_read_by_many_tasks(spark, files, tmp_path):
    _write(tmp_path / "ratings.csv", ["userId", "movieId", "rating", "timestamp"], [(i, i % 80, 3.5, i) for i in range(5000)])
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "16k")
    try:
        report = {r.file: r.rows_written for r in ingest_catalogue(spark, files, f"{tmp_path}/out").collect()}
    finally:
        spark.conf.set(key, before)
    assert report["ratings.csv"] == 5000
    assert len(list(tmp_path.glob("out/tables/ratings.parquet/part-*"))) > 1


def test_a_missing_header_is_named(spark, files, tmp_path):
    _write(tmp_path / "tags.csv", ["userId", "movieId", "label", "timestamp"], [(1, 2, "x", 3)])
    with pytest.raises(ValueError, match="tags.csv has no column tag"):
        ingest_catalogue(spark, files, f"{tmp_path}/out")


@pytest.mark.parametrize("schema", [RUN_LOG_SCHEMA, RUN_LOG_ENTRY_SCHEMA])
def test_positions_outside_the_folds_and_missing_options_are_null(spark, schema):
    folds, none = [0.1, 0.2, 0.3], {} if schema is RUN_LOG_SCHEMA else []
    rows = [(0, n, none, at, *[folds] * 6, 0.5, 0.5, 0.5, none) for n, at in enumerate((-2, -1, 9, 1))]
    log = spark.createDataFrame(rows, schema)
    assert {r.run: r.validation_acc for r in reports.run_report(log).collect()} == {0: None, 1: None, 2: None, 3: 0.2}
    assert [r.kbeans for r in reports.experiment_comparison(log).collect()] == [None]
    assert reports.run_log_gaps(log).collect() == []


def test_quality_report_of_empty_tables_has_zeros(spark, tmp_path):
    for name, schema in (("movies", "movie_id long, title string, genres string"), ("ratings", "user_id long, movie_id long, rating double, ts long"), ("tags", "user_id long, movie_id long, tag string, ts long")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert {r["rows"] for r in catalogue.input_quality_report(spark, str(tmp_path)).collect()} == {0}


def test_named_columns_keep_their_types_whatever_they_hold(spark, tmp_path):
    # Made-up rows: titles and tags that look like numbers, an id that is none, and tables without rows.
    _write(tmp_path / "movies.csv", ["movieId", "title", "genres"], [(1, 1900, 7), (2, "2001", "NA")])
    _write(tmp_path / "empty.csv", ["movieId", "title", "genres"], [])
    named = {"text": ["title", "genres"], "integers": ["movieId"]}
    found = read_csv(spark, f"{tmp_path}/movies.csv", **named)
    assert [tuple(r) for r in found.collect()] == [(1, "1900", "7"), (2, "2001", None)]
    assert found.dtypes == read_csv(spark, f"{tmp_path}/empty.csv", **named).dtypes == [("movieId", "bigint"), ("title", "string"), ("genres", "string")]
    _write(tmp_path / "tags.csv", ["userId", "movieId", "tag", "timestamp"], [(1, "", 12, 1.5), (1, 3_000_000_000, "1e3", 2)])
    tags = read_csv(spark, f"{tmp_path}/tags.csv", text=["tag"], integers=["movieId"], drop=["userId"])
    assert tags.dtypes == [("movieId", "bigint"), ("tag", "string"), ("timestamp", "double")]
    assert [tuple(r) for r in tags.collect()] == [(None, "12", 1.5), (3_000_000_000, "1e3", 2.0)]


def test_an_append_adds_only_new_runs(spark, tmp_path):
    log = str(tmp_path / "log")

    def made(*keys):
        # Made-up records with keys only.
        return spark.createDataFrame([(*k, *[None] * (len(RUN_LOG_SCHEMA) - 2)) for k in keys], RUN_LOG_SCHEMA)

    assert append_runs(spark, made((1, 0), (1, 1), (2, 0)), log) == 3
    assert append_runs(spark, made((2, 0), (2, 1), (2, 1), (3, 0)), log) == 2
    assert sorted((r.experiment_id, r.run) for r in read_run_log(spark, log).collect()) == [(1, 0), (1, 1), (2, 0), (2, 1), (3, 0)]
    assert sorted(p.name for p in (tmp_path / "log").glob("exp*")) == ["experiments=0"]
    assert append_runs(spark, made((999, 0), (1000, 0), (3, 0)), log) == 2
    assert sorted(p.name for p in (tmp_path / "log").glob("exp*")) == ["experiments=0", "experiments=1"]


def test_a_name_listed_twice_keeps_its_last_value(spark):
    # Made-up importances: two features share a name.
    record = (1, 0, [("depth", "3")], *[None] * 10, [("a", 0.5), ("b", 0.25), ("a", 0.125), ("c", 0.125)])
    (row,) = entries_to_maps(spark.createDataFrame([record], RUN_LOG_ENTRY_SCHEMA)).collect()
    assert row.feature_importance == {"b": 0.25, "a": 0.125, "c": 0.125} and row.params == {"depth": "3"}

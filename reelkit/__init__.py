"""reelkit: model-ready features and evaluated decision trees from a movie catalogue.

The library turns a catalogue of movies plus their rating and tagging events into
per-movie features (an above-average label, genre and tag encodings, daily activity
profiles and their bins), makes repeatable holdout splits and stratified folds,
cross-validates Spark MLlib decision trees, and reports metrics over repeated runs.

Every operator is a function from DataFrames to DataFrames built from Spark SQL
expressions, so Catalyst plans, prunes and pushes down the work.  Sub-packages:

* ``functions`` - column expressions (text normalisation, tokens, UTC days, hashing)
* ``sources``   - readers and writers (tables, CSV, the JSON run log, ingest)
* ``operators`` - the DataFrame operators (labels, activity, tags, bins, sampling, trees)
* ``plans``     - end-to-end jobs of the form ``job(spark, data_dir) -> DataFrame``
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

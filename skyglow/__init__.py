"""skyglow: rare-event (aurora) detection on sensor time series, built on Spark.

The library turns a raw sky-camera station feed and sparse hand labels into a
cleaned feature table with rolling time-window features, produces exact and
reproducible training splits, scores the rows with stored dense networks (in
full precision and 8-bit form) or boosted trees, trains such networks on
executors, and evaluates every model with exact ROC curves and cuts chosen
for a false-positive budget.

Subpackages:

- ``sources``: readers and writers of feed, label, feature, split, prediction
  and experiment-metadata tables.
- ``functions``: column expressions (time and number parsing, clipping,
  z-scoring, 8-bit quantization, array arithmetic, solar elevation).
- ``operators``: DataFrame -> DataFrame building blocks (rolling windows,
  distributed ranks, splits, profiling, evaluation, networks, trees).
- ``plans``: composed pipelines (feature table, model input, scoring runs).
- ``streaming``: Structured Streaming jobs for live rolling means and alerts.
- ``jobs``: table-level jobs, each taking a session and a folder of tables.
"""

__version__ = "0.1.0"

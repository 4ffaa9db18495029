"""tickertone: a Spark-native engine that relates forum posts to daily market prices.

It reads a crawled post dump and live post and price topics, matches posts to
companies, labels their tone, rolls them into an engagement-weighted daily
sentiment index per ticker, joins that index to daily closes, builds
model-ready 30-day windows, and trains, applies and evaluates one sequence
forecaster per ticker across a cluster.

Sub-packages:

* ``functions``  -- column expressions (award coins, day keys, engagement, squash, lexicon labels)
* ``operators``  -- ``DataFrame -> DataFrame`` steps (dedup, matching, aggregation, windows, metrics, models)
* ``sources``    -- readers and writers (JSON dumps, per-ticker CSV, message topics, stores)
* ``streaming``  -- checkpointed Structured Streaming jobs
* ``plans``      -- end-to-end jobs over a folder of tables, one function per job
"""

__version__ = "0.1.0"

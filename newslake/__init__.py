"""newslake: a Spark-native analytics engine for news events and the articles behind them.

The package turns daily event exports into layered tables (bronze, silver, gold,
platinum), crawled pages into clean article text, articles into token-budgeted
embedding batches and vectors, and vectors into ranked search answers. Every job is a
function from DataFrames to DataFrames; Python runs on executors only where a
per-row library is needed (HTML parsing, ZIP members, byte-pair tokens, packing and
vector blocks).

Layout:

* ``functions`` - column expressions and the small per-row helpers behind them.
* ``sources`` - readers and writers: feed TSV, JSON articles, archives, listings, tables.
* ``operators`` - the DataFrame jobs: layers, series statistics, extraction, crawl,
  batching, vectors and search.
* ``plans`` - end-to-end flows (layer refreshes, dashboard, downloads, indexing) and the
  ``(spark, data_dir)`` entry points of every query.
* ``streaming`` - Structured Streaming jobs: bronze ingest, archive landing, the live
  daily series and the crawl loop.
"""

__version__ = "0.1.0"

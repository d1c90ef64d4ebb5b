"""replaylab: listening-history analytics on Spark.

The package turns landed "recently played" poll responses and audio-feature
responses into a four-table star schema (plays, albums, artists,
audio_features), computes weekly listening reports for one listener or for
every listener in one job, renders them as digests and short posts, and
derives content features from a song catalogue.

Layout:

* ``sources``   - declared schemas, table readers, CSV/JDBC connectors, sinks
* ``functions`` - Column -> Column helpers (time zones, play keys, decades, list parsing)
* ``operators`` - DataFrame -> DataFrame building blocks (flattening, loads, reports, features)
* ``plans``     - end-to-end jobs over a folder of tables, one per named query
* ``streaming`` - Structured Streaming versions of the loads and daily counters
"""

__version__ = "0.1.0"

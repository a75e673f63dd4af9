"""pedalstream: bike-share trip feed analytics on Spark.

The library turns raw CSV trip lines, delivered as broker messages or as files
in a landing folder, into a typed trip table; sets malformed lines aside; groups
trips into tumbling or sliding arrival windows; and computes per-window trip
metrics (longest, shortest, mean and exact lower-median duration, median rider
age) and busiest-station rankings.  The same DataFrame operators serve batch
jobs, backfills over the typed archive and a Structured Streaming job.

Layout:
    functions/   column expressions (decoding, line repair, casts, windows)
    operators/   DataFrame -> DataFrame transformations and aggregations
    sources/     table, message-stream and landing-file readers
    sinks/       archive, warehouse and topic writers
    streaming/   Structured Streaming jobs built on the operators
    plans/       complete jobs over a folder of input tables
"""

__version__ = "0.1.0"

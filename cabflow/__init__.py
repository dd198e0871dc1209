"""cabflow: trip analytics on Spark.

Ingests taxi trip records (typed tables, raw comma-separated lines, gzip
files stored as byte slices, or a keyed message log), places pickups and
drop-offs on a 500 m grid, and ranks the most frequent routes and the most
profitable areas over sliding time windows, in batch and as Structured
Streaming jobs.
"""

__all__ = ["session", "functions", "operators", "sources", "plans", "streaming"]

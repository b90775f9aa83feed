"""beatwise: heartbeat anomaly detection on Spark.

Learns typical beat shapes from normal recordings with k-means (in batch with
an elbow rule for k, or online from a stream), scores beats from tables and
streams by their Euclidean distance to the nearest learned shape, and returns
verdicts and diagnostics as ordinary DataFrames.

Subpackages:

- ``sources``: readers for CSV beat lines, stream records and stored models,
  plus the file-backed topic used in place of a message broker.
- ``functions``: column expressions (number parsing, vector arithmetic).
- ``operators``: scoring, k-means training, the online update, diagnostics.
- ``streaming``: Structured Streaming jobs for detection and online training.
- ``plans``: end-to-end jobs, one function per named query.
"""

__version__ = "0.1.0"

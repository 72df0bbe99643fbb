"""ledgerwatch: anomaly detection for payment transactions on Apache Spark.

The library validates and parses transactions, builds and scales features,
trains a small autoencoder on normal activity across the cluster, scores
each transaction by its reconstruction error, routes predictions and alerts
to their sinks and reports on recent alerts.  The same DataFrame functions
serve batch jobs and Structured Streaming.
"""

__version__ = "0.1.0"

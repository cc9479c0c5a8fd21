"""gridshare: weekly team tendencies in play-level American-football data, on Spark.

The library classifies plays under a catalogue of metrics, computes each
category's share of a team's plays per week (the *category share*), stores the
share tables as partitioned Parquet and derives chart-ready reports, league
baselines, audits and feed ingestion jobs from them.  Every job is a lazy
Spark DataFrame plan over the input tables.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

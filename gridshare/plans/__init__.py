"""End-to-end jobs: the metric catalogue, share-table build, reports,
league analytics, audits, feed ingestion and the pass-tendency model."""

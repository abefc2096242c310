"""DataFrame-to-DataFrame operators: ingestion, features, detectors and tuning."""

"""Anomaly detection for street-lighting smart meters, built on Spark DataFrames.

Nested telemetry documents are flattened into typed readings, joined to a town
lookup, aggregated into monthly per-capita profiles per point of delivery (POD)
and scored by three unsupervised detectors (PCA reconstruction error,
isolation forest and local outlier factor) whose two-of-three vote is appended
to a results table.
"""

__all__ = ["config"]

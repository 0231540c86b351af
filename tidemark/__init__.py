"""tidemark: daily market panels and metrics as Spark DataFrame jobs.

The library turns raw daily asset snapshots (JSON payloads per asset and day)
into typed history, long and wide panels, per-asset metrics at any time grain,
cross-asset extremes, pairwise correlations and reports. Every operator is a
plain ``DataFrame -> DataFrame`` function that Spark plans and runs.
"""

__version__ = "0.1.0"

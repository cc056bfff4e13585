"""Highway telemetry analytics on Spark.

Derives speeds, live alerts, bans, road statistics and forecasts from vehicle position reports,
in both batch and streaming modes. See README.md for an overview.
"""

__version__ = "0.1.0"

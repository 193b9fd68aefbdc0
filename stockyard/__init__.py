"""Spark jobs for a parts distributor: sales warehouse, supplier catalogue and platform telemetry."""

__version__ = "0.1.0"

"""Sinks: versioned table publishing with additive schema merge."""

from stratum.sinks.tables import Lakehouse, SchemaConflict

__all__ = ["Lakehouse", "SchemaConflict"]

"""Sinks: report tables (files or JDBC), keyed merges and dead letters."""

__all__ = []

"""Spark ML models that predict missing metadata for scripts, tables and columns."""

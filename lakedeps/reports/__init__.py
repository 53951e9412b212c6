"""Lineage reports for data teams, returned as DataFrames."""

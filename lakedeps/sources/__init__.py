"""Readers and writers for snapshot tables, object storage, the catalog and result tables."""

"""Table and column lineage for a bronze / silver / gold data lake, computed with Spark."""

__version__ = "0.1.0"

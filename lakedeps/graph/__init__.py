"""Graph algorithms over an edge table with the columns ``source`` and ``target``."""

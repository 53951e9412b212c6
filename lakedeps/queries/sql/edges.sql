SELECT DISTINCT source, target FROM edge_mentions

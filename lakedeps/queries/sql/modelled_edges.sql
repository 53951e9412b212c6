SELECT DISTINCT source, target FROM edge_mentions WHERE layer <> 'bronze' AND source <> target

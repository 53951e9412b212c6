SELECT source, target AS bronze_table FROM edge_mentions WHERE layer = 'bronze'

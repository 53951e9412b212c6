SELECT source AS node FROM edges UNION SELECT target FROM edges

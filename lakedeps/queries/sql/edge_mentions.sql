SELECT *, $source AS source, $target AS target FROM script_mentions WHERE $gives_edge

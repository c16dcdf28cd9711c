"""Models that predict missing facts in the graph. Training uses joins and aggregations and is reproducible."""

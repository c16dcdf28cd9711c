"""DataFrame utilities that keep partitions balanced on very large tables with skewed keys."""

"""Row-level helpers, most of which return Spark SQL expression strings."""

"""Table readers and writers. A path may be any URI that Spark can access."""

"""DataFrame-to-DataFrame operators: text features, vectors, statistics and caches."""

"""DataFrame operators: cleaning, aggregation, top-k and snapshots."""

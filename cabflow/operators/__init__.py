"""DataFrame operators: enrichment, sliding windows, route and area
aggregates, top-k ranking, ordered scans and map features."""

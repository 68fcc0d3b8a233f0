"""DataFrame operators: enrichment joins, directory checks, access decisions, sketches."""

"""DataFrame operators: curation, relevance, catalogue merges, file work and reports."""

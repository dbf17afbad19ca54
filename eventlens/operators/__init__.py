"""DataFrame-to-DataFrame operators: filters, de-duplication, enrichment, aggregates, distributions, k-means."""

"""DataFrame-to-DataFrame operators: staging, enrichment, marts, serving,
quality checks, digests and issue threads."""

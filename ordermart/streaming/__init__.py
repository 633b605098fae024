"""Live order feed: landing, enrichment and incrementally kept summaries."""

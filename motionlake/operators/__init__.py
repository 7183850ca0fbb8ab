"""DataFrame-to-DataFrame building blocks: alignment, segments, tagging, quality rules."""

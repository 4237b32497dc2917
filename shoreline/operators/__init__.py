"""DataFrame-to-DataFrame jobs: cleaners, dimensions, the wide join, marts and reports."""

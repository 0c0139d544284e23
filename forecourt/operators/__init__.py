"""DataFrame-to-DataFrame transformations. Thresholds and seeds are passed as arguments."""

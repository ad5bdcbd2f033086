"""Near-duplicate detection using SimHash fingerprints and exact Hamming distance search."""

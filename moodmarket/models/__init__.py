"""Models that are learned from the data or supplied by the caller."""

"""Models fitted to the measurements: prediction, site clustering and ordination."""

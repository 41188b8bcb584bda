"""Models fitted on the archive. Each is trained on data before a cutoff and evaluated after it."""

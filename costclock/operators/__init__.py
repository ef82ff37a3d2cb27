"""DataFrame -> DataFrame steps of the time-accounting pipeline."""

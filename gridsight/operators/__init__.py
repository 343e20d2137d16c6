"""DataFrame -> DataFrame building blocks of the feature and evaluation jobs."""

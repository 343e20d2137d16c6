"""Column helpers: UTC rasters, local wall time per zone, and signal transforms."""

"""Heart rate and movement metrics that per-minute means do not capture."""

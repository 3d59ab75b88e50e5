"""Models that are trained on Spark and can be saved to and loaded from a path."""

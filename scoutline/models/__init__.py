"""Features and the regression forest of round points (Spark MLlib)."""

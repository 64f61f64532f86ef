"""Models trained on and applied to the service's own data, entirely in Spark."""

"""Models trained on the telemetry. Spark aggregates the data; only coefficients leave the cluster."""

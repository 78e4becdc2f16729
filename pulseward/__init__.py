"""Spark jobs for bedside heart-rate telemetry and the services that transport it."""

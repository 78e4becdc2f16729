"""Jobs that ingest readings from bedside device files to the topic, and from the topic to the stores."""

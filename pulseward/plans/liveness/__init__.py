"""Jobs that monitor consumer and service health: outages, failovers and status pages."""

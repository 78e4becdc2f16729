"""Jobs for the ward dashboard: bed selection, time series, alerts and zones."""

"""Jobs that build reports from load-test run logs."""

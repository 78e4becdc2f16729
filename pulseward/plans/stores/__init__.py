"""Jobs that load, export, back up, compact and repair the stores."""

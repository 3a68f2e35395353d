"""Reports and statistics over the master table."""

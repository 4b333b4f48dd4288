"""Scheduled jobs. Each takes a warehouse and a run, and can be restarted with the same run if interrupted."""

"""Streaming versions of the jobs. State is kept in stored tables, so late-arriving rows are never dropped."""

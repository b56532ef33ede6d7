"""Named queries and batch jobs."""

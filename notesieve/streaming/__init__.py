"""Run the funnel on streaming file sources, with exactly-once semantics across restarts."""

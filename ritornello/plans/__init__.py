"""Multi-step jobs that persist their results. Each is safe to rerun or restart after a failure."""

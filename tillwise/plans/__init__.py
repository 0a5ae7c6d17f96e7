"""Multi-step batch jobs that load, publish and refresh stored tables."""

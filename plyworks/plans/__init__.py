"""Batch jobs: each reads from paths, runs operators and publishes or reports the result."""

"""Structured Streaming forms of the jobs: checkpointed, restart-safe landings."""

"""Batch jobs that load, merge, refresh and publish the stored tables."""

"""Pipelines that run several steps or reports as one job."""

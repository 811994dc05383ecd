"""Batch jobs that load and maintain the data lake."""

"""Batch jobs that maintain the warehouse tables."""

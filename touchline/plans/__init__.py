"""Batch jobs that combine sources and operators and publish their results to a warehouse."""

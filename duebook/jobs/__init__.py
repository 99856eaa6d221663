"""Batch entry points that take input and output paths and publish their results."""

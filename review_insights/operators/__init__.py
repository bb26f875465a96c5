"""Batch stages as ``DataFrame -> DataFrame`` functions."""

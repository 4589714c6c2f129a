"""Batch jobs that build and maintain the order tables."""

"""Batch jobs that chain sources, operators and sinks, and take their locations as arguments."""

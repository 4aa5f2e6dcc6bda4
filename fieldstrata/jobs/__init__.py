"""Batch jobs that take their inputs and settings as arguments and publish their output."""

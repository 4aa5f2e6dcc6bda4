"""Streaming jobs run as backfills over historical data."""

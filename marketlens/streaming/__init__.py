"""Structured Streaming jobs: tick bars, quotes, VWAP, clean tick landing and signal refresh."""

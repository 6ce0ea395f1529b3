"""Structured Streaming jobs that keep the sales, demand and forecast tables current."""

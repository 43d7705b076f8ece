"""Structured Streaming ingestion and scoring that survive restarts."""

"""Structured Streaming: the sync as a stream of landed pages, with running reports."""

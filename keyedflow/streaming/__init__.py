"""Structured Streaming forms of the operators, and sinks that survive restarts."""

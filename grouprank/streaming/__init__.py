"""Structured Streaming jobs: continuous ranking of test offers and the session audit."""

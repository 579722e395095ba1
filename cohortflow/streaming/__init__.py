"""Streaming of cohortflow."""

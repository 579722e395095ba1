"""Sinks of cohortflow."""

"""Operators of cohortflow."""

"""Functions of cohortflow."""

"""Sources of cohortflow."""

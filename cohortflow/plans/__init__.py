"""Plans of cohortflow."""

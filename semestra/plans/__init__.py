"""Logical plans shared across jobs, so that each business rule for the logs is defined once."""

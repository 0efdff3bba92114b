"""Composed reports, batch jobs and stored tables built from the operators."""

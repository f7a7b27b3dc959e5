"""Intermediate results of job steps, for debugging why a row was kept or dropped."""

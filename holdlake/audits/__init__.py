"""Audits for data a load would drop and for stored data quality issues that affect reports."""

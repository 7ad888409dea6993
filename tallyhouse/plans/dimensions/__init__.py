"""Maintenance and audits of the dimension tables."""

"""Change log audits, maintenance jobs and derived tables."""

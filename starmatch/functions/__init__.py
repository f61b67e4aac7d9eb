"""Reusable column expressions that perform no joins or aggregations themselves."""

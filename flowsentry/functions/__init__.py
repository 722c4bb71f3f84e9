"""Spark SQL expression strings that define the domain rules in one place."""

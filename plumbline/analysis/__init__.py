"""Approximate aggregations, entity resolution and predictive models built on the staging tables."""

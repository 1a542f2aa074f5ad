"""Analytical queries on the fleet tables for operations, billing and planning."""

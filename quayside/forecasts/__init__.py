"""Fetch, parse and load weather forecasts, and analyze their revision history."""

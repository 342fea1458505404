"""Upgrade jobs, grouped by business area. Each applies generic operators to the declared tables."""

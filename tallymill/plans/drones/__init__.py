"""Drone usage reports and their dashboard aggregates."""

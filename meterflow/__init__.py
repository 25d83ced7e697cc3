"""Interval electricity-meter analytics on Spark."""

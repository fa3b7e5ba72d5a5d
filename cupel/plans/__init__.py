"""Retail jobs and reports for customers, orders, their feeds and the run log."""

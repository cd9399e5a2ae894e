"""Compute, publish, audit and refresh the three sales reports."""

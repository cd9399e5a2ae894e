"""Forecasts, predictions and other models fitted to the sales history."""

"""Forecasting models that train only on historical data and return predictions alongside actuals."""

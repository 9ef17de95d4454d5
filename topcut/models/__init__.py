"""Estimation, forecasting and clustering models fitted on tournament results."""

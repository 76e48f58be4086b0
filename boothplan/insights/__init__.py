"""Analyses that cross-check the targets: backtesting, approximations, forecasting and alternative peer groups."""

"""Predictive and optimisation models: risk scores, delivery promises, forecasts and carrier allocation."""

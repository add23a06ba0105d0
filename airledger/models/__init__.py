"""Forecasting, imputation and pattern mining models trained on the readings."""

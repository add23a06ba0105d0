"""Airledger: load air-quality readings into a keyed warehouse on Spark and analyse them."""

__version__ = "0.1.0"

"""Readers for tables, the gazetteer, population workbooks and the readings service."""

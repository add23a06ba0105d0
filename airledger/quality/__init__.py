"""Data-quality checks on stored tables and on inputs that are about to be loaded."""

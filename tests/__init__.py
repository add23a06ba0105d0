"""Tests for the airledger package."""

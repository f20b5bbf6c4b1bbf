"""Tests for grantmill."""

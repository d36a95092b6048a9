"""Whole jobs: loads, snapshot builds, reports and models."""

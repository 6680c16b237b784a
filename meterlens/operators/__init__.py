"""Reusable DataFrame operators over the billing tables."""

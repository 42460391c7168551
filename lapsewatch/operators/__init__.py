"""Reusable DataFrame transformations. They do not persist their results."""

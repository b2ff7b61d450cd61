"""Marketplace analyses, implemented as DataFrame transformations."""

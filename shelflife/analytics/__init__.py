"""Catalogue reports, implemented as DataFrame transformations."""

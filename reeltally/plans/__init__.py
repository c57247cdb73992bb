"""Analyses implemented as DataFrame transformations.

A ``movies`` parameter expects the cleaned catalogue from ``plans.catalogue``, whether it was
read from a table or from CSV exports.
"""

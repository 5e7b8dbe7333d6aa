"""Analytic operators: lazy DataFrame -> DataFrame transformations by topic."""

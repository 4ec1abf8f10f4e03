"""Operators on points: tables with an ``array<double>`` column ``point``."""

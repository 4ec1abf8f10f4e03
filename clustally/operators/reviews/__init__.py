"""Operators on review tables with ``product_id, user_id, rating`` and an optional ``ts``."""

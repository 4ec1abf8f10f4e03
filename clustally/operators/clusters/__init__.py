"""Operators on clusterings: DataFrames of valid points, each with a ``cluster_id``."""

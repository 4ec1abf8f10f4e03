"""Aggregations, joins and sorts that stay balanced under data skew."""

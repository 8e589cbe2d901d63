"""Exact joins, ranking, quantiles and run detection that stay distributed under key skew."""

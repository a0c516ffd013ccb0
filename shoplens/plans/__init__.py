"""Marts, metric queries, reports and jobs composed from the operators."""

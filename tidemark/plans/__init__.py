"""Composed plans: the market workspace, reports and metric queries."""

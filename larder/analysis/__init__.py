"""Analyses beyond the three marts: history, drill-downs, estimates and product relationships."""

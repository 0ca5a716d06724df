"""Readers and writers for input tables, dumps, landed CSV files and stored warehouse tables."""

"""Readers and writers for landed CSV files, warehouse tables and relational databases."""

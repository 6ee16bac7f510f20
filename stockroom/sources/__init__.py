"""Readers and loaders: workbooks, stored catalog pages, and the warehouse tables."""

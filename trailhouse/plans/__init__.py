"""Composite jobs that store tables: gold refresh and the end-to-end refresh."""

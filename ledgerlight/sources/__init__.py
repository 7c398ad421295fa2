"""Data sources and sinks: landed files, input tables, the warehouse and scratch storage."""

"""Readers for deliveries and tables, and writers for stores, exports and intermediate results."""

"""Spark ML jobs over the store: allele scoring, sample ancestry PCA and family clustering."""

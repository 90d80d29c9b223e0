"""Column expressions: cell parsing, variant and genotype predicates, and statistics."""

"""DataFrame-to-DataFrame operators: indexing, bronze/silver/gold stages, reports."""

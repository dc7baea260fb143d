"""End-to-end jobs that read their inputs, chain the operators and store the results."""

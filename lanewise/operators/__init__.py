"""Table-level operators: namespaces and typed tables, writes with schema rules,
row changes, data-quality rules, joins and the row-history table."""

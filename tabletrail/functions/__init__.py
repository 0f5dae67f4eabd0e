"""Column expressions: parameter lookups, page names, click rules, labels and statistics."""

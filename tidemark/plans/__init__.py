"""End-to-end jobs built from the operators, and their table-folder entry points."""

"""Column expressions shared by loaders, marts and reports."""

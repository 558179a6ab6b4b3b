"""Reading input tables and raw export files; writing relations."""

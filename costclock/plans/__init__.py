"""Jobs that compose the operators, write tables and return results."""

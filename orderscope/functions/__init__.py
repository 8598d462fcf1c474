"""Column expressions that Spark lacks as one built-in, composed from built-ins."""

"""Reading the input tables with declared schemas, and writing results."""

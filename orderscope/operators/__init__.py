"""Relational building blocks that Spark composes from its own operators."""

"""Domain-free operators composed from Spark DataFrame operations."""

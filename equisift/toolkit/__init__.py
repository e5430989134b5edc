"""Domain-agnostic Spark utilities for ranking, skewed joins and shared storage."""

"""Domain-agnostic relational operators."""

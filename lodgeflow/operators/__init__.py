"""Domain-agnostic DataFrame operators that stay parallel under heavy data skew."""

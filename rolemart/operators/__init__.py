"""Domain-agnostic DataFrame operators. Each handles data skew, where one group contains most of the rows."""

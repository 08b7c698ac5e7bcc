"""Generic DataFrame operators with no recall-specific logic, parameterised by keys, sort orders and columns."""

"""Column functions shared by the operators (text tidying, keys, time)."""

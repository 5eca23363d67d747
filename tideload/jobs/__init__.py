"""Jobs that modify the warehouse by running operators, then publishing and auditing the results."""

"""Reports, operator queries and jobs composed from the operators."""

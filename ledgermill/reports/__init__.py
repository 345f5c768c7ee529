"""Reports built on the detail tables and the turnover and balance marts."""

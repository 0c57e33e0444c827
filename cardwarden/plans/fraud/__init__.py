"""Jobs that run individual fraud rules, build fraud reports and analyze rule hits."""

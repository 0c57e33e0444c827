"""Jobs that read from and write to relational databases."""

"""Jobs that analyze links between clients, and between cards and terminals."""

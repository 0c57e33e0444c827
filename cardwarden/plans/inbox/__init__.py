"""Jobs that discover branch office file drops and ingest them into each branch's warehouse."""

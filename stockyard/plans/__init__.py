"""Jobs: each reads the raw tables under a folder, runs operators and returns or writes a result."""

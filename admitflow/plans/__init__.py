"""Jobs: operators wired to the stored tables, run by name with a session and a tables folder."""

"""Named jobs.  Each takes a session and the folder holding the landed tables and returns a DataFrame."""

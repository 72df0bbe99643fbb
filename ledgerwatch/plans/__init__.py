"""Jobs: each function takes a session and the folder holding the tables, runs
one piece of the detector's data work over the whole tables and returns the
result as a DataFrame."""

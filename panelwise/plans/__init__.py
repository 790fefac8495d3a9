"""Jobs: each function takes a session and the folder of landed tables and returns a DataFrame."""

"""End-to-end jobs. Each takes a session and the folder of raw tables, plus keyword
parameters with the project defaults, and returns a DataFrame."""

"""End-to-end jobs.  Each takes a Spark session and the folder holding the
input tables, reads them with declared schemas and returns a DataFrame."""

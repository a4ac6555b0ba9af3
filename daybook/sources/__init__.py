"""Database, text file and table readers for the two source channels."""

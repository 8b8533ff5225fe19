"""Reading and writing the tables and text forms the jobs exchange."""

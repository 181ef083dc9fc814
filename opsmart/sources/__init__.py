"""Read from the data lake and write job outputs."""

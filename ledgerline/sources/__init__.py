"""Reading and writing tables, feed files, raw responses and HTTP feeds."""

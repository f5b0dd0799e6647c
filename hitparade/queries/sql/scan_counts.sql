SELECT * FROM file_counts

SELECT * FROM next_blocklist

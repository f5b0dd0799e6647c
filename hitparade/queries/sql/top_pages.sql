SELECT * FROM overall_ranks WHERE domain_rank <= 25

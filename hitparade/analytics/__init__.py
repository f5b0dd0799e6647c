"""DataFrame transformations for analyzing view counts, the blocklist and rankings."""

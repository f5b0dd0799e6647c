"""Readers for count files, blocklists, published reports and stored tables."""

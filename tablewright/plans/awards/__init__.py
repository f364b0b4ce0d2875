"""Film award nomination counts per nominee and role, from tab-separated files or a table."""

"""Table maintenance: working copies, row counts, backups and restores."""

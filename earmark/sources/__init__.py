"""Reading landed tables and raw logs, flattening API pages, writing tables."""

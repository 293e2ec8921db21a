"""Reading the raw feeds: source tables, JSON files, raw text lines and file inventories."""

"""Extract clean records from raw collector data (runs, pages and browser-captured cards)."""

"""Table maintenance: exports, placeholders for missing parent records, draft orders and bulk corrections."""

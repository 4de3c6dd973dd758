SELECT * FROM item_terms ORDER BY occurrences DESC, term DESC LIMIT 10

SELECT * FROM known_items

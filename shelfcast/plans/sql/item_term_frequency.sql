SELECT * FROM item_terms

SELECT * FROM shop_term_counts

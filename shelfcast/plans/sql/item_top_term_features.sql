SELECT item_id, term, term_rank, occurrences, len([t FOR t IN terms IF t = term]) AS term_count
FROM item_words,
     (SELECT *, (row_number() OVER (ORDER BY occurrences DESC, term DESC))::INT AS term_rank
      FROM item_terms QUALIFY term_rank <= 10)

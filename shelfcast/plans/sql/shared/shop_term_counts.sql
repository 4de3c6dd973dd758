-- Every shop with each of the ten most frequent terms that is not a location.
SELECT shop_id, loc_name, term,
       CASE WHEN term IS NOT NULL THEN len([t FOR t IN terms IF t = term]) END AS term_count
FROM shop_words
LEFT JOIN (SELECT term
           FROM (SELECT term FROM (SELECT unnest(terms) AS term FROM shop_words)
                 GROUP BY term ORDER BY count(*) DESC, term DESC LIMIT 10)
           ANTI JOIN shop_words ON upper(term) = loc_name) ON true

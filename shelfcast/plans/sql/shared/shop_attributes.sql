SELECT shop_id, loc_name,
       coalesce(string_agg(term || '=' || term_count, ',' ORDER BY term) FILTER (term_count > 0), '')
           AS shop_terms
FROM shop_term_counts
GROUP BY shop_id, loc_name

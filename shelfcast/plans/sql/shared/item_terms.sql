SELECT term, count(*) AS occurrences FROM (SELECT unnest(terms) AS term FROM item_words) GROUP BY term

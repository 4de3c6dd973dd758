-- Every document climbs its source's tree and then the tree of all sources, one level per step.
WITH RECURSIVE leaves AS (
    SELECT doc_id, dense_rank() OVER (ORDER BY source NULLS FIRST) - 1 AS tree,
           row_number() OVER (PARTITION BY source ORDER BY doc_id) - 1 AS place,
           count(*) OVER (PARTITION BY source) AS width,
           sha256(array_to_string([coalesce(strlen(field) || ':' || field, '-')
               FOR field IN [doc_id::VARCHAR, source, lang, n_chars::VARCHAR, text]], '')) AS digest
    FROM documents
), lower_nodes AS (
    SELECT tree, 1::BIGINT AS span, place, width, digest FROM leaves
    UNION ALL
    SELECT tree, span * 3, place // 3, (width + 2) // 3, sha256(string_agg(digest, '' ORDER BY place))
    FROM lower_nodes WHERE width > 1 GROUP BY ALL
), upper_nodes AS (
    SELECT 1::BIGINT AS span, tree AS place, count(*) OVER () AS width, digest FROM lower_nodes WHERE width = 1
    UNION ALL
    SELECT span * 3, place // 3, (width + 2) // 3, sha256(string_agg(digest, '' ORDER BY place))
    FROM upper_nodes WHERE width > 1 GROUP BY ALL
), siblings AS (
    SELECT doc_id, 1 AS tier, n.span, n.place, n.digest
    FROM leaves l JOIN (SELECT DISTINCT tree, span FROM lower_nodes) s USING (tree)
    JOIN lower_nodes n ON n.tree = l.tree AND n.span = s.span AND n.place // 3 = l.place // s.span // 3
    WHERE n.place <> l.place // s.span
    UNION ALL
    SELECT doc_id, 2, n.span, n.place, n.digest
    FROM leaves l JOIN upper_nodes n ON n.place // 3 = l.tree // n.span // 3 AND n.place <> l.tree // n.span
)
SELECT doc_id, l.digest AS leaf, s.digest AS subroot, (SELECT digest FROM upper_nodes WHERE width = 1) AS root,
       sha256(coalesce(proof, '')) AS proof_sha256
FROM leaves l JOIN lower_nodes s ON s.tree = l.tree AND s.width = 1
LEFT JOIN (SELECT doc_id, string_agg(digest, '' ORDER BY tier, span, place) AS proof FROM siblings GROUP BY doc_id)
    USING (doc_id)

WITH texts AS (
    SELECT true AS is_doc, doc_id AS id, text FROM documents
    UNION ALL
    SELECT false, item_id, text FROM benchmark
), split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_doc, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE NOT is_doc AND len(words) > 0
), windows AS MATERIALIZED (
    SELECT row_no, is_doc, id, size,
           unnest(range(1, len(words) - size + 2)) AS first,
           unnest([array_to_string(words[at_word:at_word + size - 1], ' ')
                   FOR at_word IN range(1, len(words) - size + 2)]) AS wording
    FROM split JOIN sizes ON is_doc OR size = least(len(words), 10)
), hits AS (
    SELECT doc.row_no, CAST(item.id AS VARCHAR) AS item_id, unnest(range(doc.first, doc.first + doc.size)) AS word_no
    FROM windows doc JOIN windows item USING (wording)
    WHERE doc.is_doc AND NOT item.is_doc
)
SELECT any_value(id) AS doc_id,
       any_value(len(words)) AS n_words,
       count(DISTINCT word_no) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(word_no) > 0 AS contaminated
FROM split LEFT JOIN hits USING (row_no)
WHERE is_doc
GROUP BY row_no

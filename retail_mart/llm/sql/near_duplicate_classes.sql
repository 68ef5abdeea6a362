WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS position
    FROM worded
), shingled AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM placed
    QUALIFY position <= greatest(n_words - 4, 1)
), sized AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM worded LEFT JOIN shingled USING (doc_id)
    GROUP BY doc_id
), overlapping AS (
    SELECT a.doc_id, b.doc_id AS other_id, count(*) AS shared
    FROM shingled a JOIN shingled b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), linked AS (
    SELECT o.doc_id, o.other_id
    FROM overlapping o JOIN sized a ON a.doc_id = o.doc_id JOIN sized b ON b.doc_id = o.other_id
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
), reached (doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sized
    UNION
    SELECT r.doc_id, l.other_id FROM reached r JOIN linked l ON l.doc_id = r.other_id
)
SELECT
    doc_id,
    n_shingles,
    (SELECT min(other_id) FROM reached r WHERE r.doc_id = s.doc_id) AS component_id,
    (SELECT count(*) FROM linked l WHERE l.doc_id = s.doc_id) AS n_links
FROM sized s

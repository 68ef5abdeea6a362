WITH RECURSIVE directed AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), linked AS (
    SELECT a.vec_id, b.vec_id AS other_id
    FROM directed a JOIN directed b
        ON a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95
), reached (vec_id, other_id) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT r.vec_id, l.other_id FROM reached r JOIN linked l ON l.vec_id = r.other_id
)
SELECT
    vec_id,
    (SELECT count(*) FROM linked l WHERE l.vec_id = r.vec_id) AS n_links,
    min(other_id) AS component_id,
    vec_id = min(other_id) AS kept
FROM reached r
GROUP BY vec_id

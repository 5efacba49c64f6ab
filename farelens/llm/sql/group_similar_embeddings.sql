WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM usable AS one JOIN usable AS other ON one.label = other.label AND one.vec_id != other.vec_id
    WHERE if(len(one.vector) = len(other.vector), list_cosine_similarity(one.vector, other.vector), NULL) >= 0.93
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT links.vec_id, other FROM links JOIN reached ON partner = reached.vec_id WHERE other < links.vec_id
)
SELECT vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id,
    vec_id = min(other) AS kept
FROM reached
GROUP BY vec_id

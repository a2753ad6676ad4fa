WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other_id
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.v) = len(b.v) AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.v, b.v) >= 0.98
), reached AS (
    SELECT vec_id, vec_id AS from_id FROM embeddings
    UNION
    SELECT links.other_id, reached.from_id FROM reached JOIN links USING (vec_id) WHERE reached.from_id < links.other_id
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(from_id) AS component_id,
       vec_id = min(from_id) AS kept
FROM reached
GROUP BY vec_id

WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS components
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asking.vec_id AS query_id, item.vec_id, list_inner_product(asking.components, item.components) AS score
    FROM whole AS asking
    JOIN whole AS item ON item.vec_id <> asking.vec_id
    WHERE asking.vec_id % 50 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id,
    score::BIGINT AS score
FROM scored
QUALIFY rank <= 5

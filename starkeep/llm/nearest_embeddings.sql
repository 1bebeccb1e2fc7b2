WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        list_sum(list_transform(q.vector, lambda x, i: x * c.vector[i])) AS product
    FROM vectors q
    JOIN vectors c ON c.vec_id != q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    row_number() OVER (
        PARTITION BY query_id ORDER BY coalesce(product, 0) DESC, vec_id
    )::INTEGER AS rank,
    vec_id,
    coalesce(product, 0)::BIGINT AS score
FROM scored
QUALIFY rank <= 5

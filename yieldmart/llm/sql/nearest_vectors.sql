-- The 20 highest quantized inner products of every twentieth embedding.
with vectors as (
    select vec_id, list_transform(embedding, lambda x: floor(64 * x::double)) as weights
    from embeddings
    where len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores as (
    select
        query.vec_id as query_id,
        candidate.vec_id,
        list_inner_product(query.weights, candidate.weights)::bigint as score
    from vectors as query
    join vectors as candidate on candidate.vec_id <> query.vec_id
    where query.vec_id % 20 = 0
)
select
    query_id,
    (row_number() over (partition by query_id order by score desc, vec_id))::int as rank,
    vec_id,
    score
from scores
qualify rank <= 20

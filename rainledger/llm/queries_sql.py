"""DuckDB reference implementations of the queries that can be expressed in SQL."""

NEAREST_EMBEDDINGS = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), distances AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_distance(asked.vector, other.vector) AS score
    FROM usable AS asked
    JOIN usable AS other ON len(asked.vector) = len(other.vector) AND asked.vec_id != other.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INT AS rank,
       vec_id, score
FROM distances
QUALIFY rank <= 10
"""

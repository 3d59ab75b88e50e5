"""DuckDB reference SQL that computes the expected results of the ``vectors`` queries."""

VECTOR_NEIGHBOURS = """
WITH usable AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
  WHERE len(embedding) > 0
    AND len(embedding) = len([number FOR number IN embedding IF isfinite(number)])
),
pairs AS (
  SELECT a.vec_id, b.vec_id AS neighbour_id, list_dot_product(a.vector, b.vector) AS product,
         sqrt(list_dot_product(a.vector, a.vector) * list_dot_product(b.vector, b.vector)) AS norm
  FROM usable a JOIN usable b ON len(a.vector) = len(b.vector) AND a.vec_id <> b.vec_id
),
scored AS (SELECT *, if(norm = 0, 0, product / norm) AS score FROM pairs)
SELECT vec_id,
       CAST(row_number() OVER (PARTITION BY vec_id ORDER BY round(score, 6) DESC, neighbour_id)
         AS INT) AS rank,
       neighbour_id, score
FROM scored QUALIFY rank <= 5
"""

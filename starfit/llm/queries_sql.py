"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_REACHED = """
reached(id, component_id) AS (
    SELECT id, id FROM items
    UNION
    SELECT links.b, component_id FROM reached JOIN links ON links.a = reached.id WHERE component_id < links.b
),
components AS (SELECT id, min(component_id) AS component_id FROM reached GROUP BY id)"""

JACCARD_GROUPS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id AS id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
placed AS (SELECT id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM split),
shingles AS (
    SELECT DISTINCT id,
        concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, lead(word, 4) OVER w)
            AS shingle
    FROM placed WINDOW w AS (PARTITION BY id ORDER BY i) QUALIFY i <= greatest(n - 4, 1)
),
items AS (SELECT id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (id) GROUP BY id),
common AS (SELECT x.id AS a, y.id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM common JOIN items x ON x.id = a JOIN items y ON y.id = b
    WHERE 100 * n >= 80 * (x.n_shingles + y.n_shingles - n)
),{_REACHED}
SELECT id AS doc_id, n_shingles, component_id FROM items JOIN components USING (id)
"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE items AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS (
    FROM items
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x != 0]) > 0
),
links AS (
    SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y ON x.id != y.id
    WHERE CASE WHEN len(x.vector) = len(y.vector) THEN list_cosine_similarity(x.vector, y.vector) END >= 0.9
),{_REACHED}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id, id = component_id AS kept
FROM components
"""

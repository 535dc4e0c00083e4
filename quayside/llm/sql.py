"""Brute-force DuckDB SQL reference implementations that the tests compare with the exact corpus queries."""


def _connected_components_cte(nodes_table: str, key: str) -> str:
    """Build the ``components`` CTE from ``nodes_table`` and ``links (a, b)``, which must list edges both ways."""
    return f"""
        reached(node, origin) AS (
            SELECT {key}, {key} FROM {nodes_table} UNION SELECT b, origin FROM reached JOIN links ON a = node),
        components AS (SELECT node AS {key}, min(origin) AS component_id FROM reached GROUP BY node)"""


DOCUMENT_CLASSES = rf"""
    WITH RECURSIVE
        worded AS (
            SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
            FROM documents),
        shingles AS (
            SELECT DISTINCT doc_id, unnest(list_transform(
                range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
            FROM worded WHERE len(words) > 0),
        sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
        links AS (
            SELECT a, b
            FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
                  FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
            JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
            WHERE 100 * shared >= 75 * (x.size + y.size - shared)),
        {_connected_components_cte("documents", "doc_id")}
    SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id
    FROM documents LEFT JOIN sizes USING (doc_id) JOIN components USING (doc_id)"""

VECTOR_CLASSES = f"""
    WITH RECURSIVE
        usable AS (
            SELECT vec_id, CAST(embedding AS DOUBLE[]) AS vector FROM embeddings
            WHERE list_bool_and(list_transform(embedding, lambda x: coalesce(isfinite(x), false)))
              AND list_bool_or(list_transform(embedding, lambda x: x <> 0))),
        links AS (
            SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y
            ON x.vec_id <> y.vec_id AND list_cosine_similarity(x.vector, y.vector) >= 0.9),
        {_connected_components_cte("embeddings", "vec_id")}
    SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, component_id,
           vec_id = component_id AS kept
    FROM embeddings JOIN components USING (vec_id)"""

ARCHIVED_PAGES = """
    SELECT page_id, payload_bytes, payload_digest, if(original < page_id, 'revisit', 'response') AS record_type,
           if(original < page_id, original, NULL) AS refers_to
    FROM (SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
                 if(payload_bytes >= 100, min(page_id) OVER (PARTITION BY html), NULL) AS original
          FROM pages)"""

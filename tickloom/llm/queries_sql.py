"""DuckDB SQL reference implementations of the corpus queries, over the same tables. Only for small tables."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_CONNECTED_COMPONENTS_CTE = """
reached(id, other) AS (SELECT id, id FROM nodes UNION SELECT id, b FROM reached JOIN links ON other = a),
components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""

SUBSTRING_DEDUP = f"""
WITH split AS (SELECT doc_id, {_WORDS.format("text")} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
),
repeats AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

COSINE_GROUPS = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0
),
links AS (
    SELECT one.id AS a, other.id AS b FROM usable one JOIN usable other USING (label)
    WHERE one.id <> other.id AND list_cosine_similarity(one.vector, other.vector) >= 0.98
),{_CONNECTED_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id, id = component_id AS kept
FROM components
"""

JACCARD_GROUPS = f"""
WITH RECURSIVE split AS (SELECT doc_id AS id, {_WORDS.format(_LOWER.format("text"))} AS words FROM documents),
nodes AS (
    SELECT id, CASE WHEN len(words) < 2 THEN words ELSE
        list_distinct([pair[1] || ' ' || pair[2] FOR pair IN list_zip(words, words[2:], true)]) END AS shingles
    FROM split
),
members AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes),
links AS (
    SELECT one.id AS a, other.id AS b FROM members one JOIN members other USING (shingle)
    GROUP BY a, b, one.size, other.size HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
),{_CONNECTED_COMPONENTS_CTE}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)
"""

LINE_DEDUP = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, regexp_replace({_LOWER.format("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines
),
judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER alike >= 3 AND doc_id < max(doc_id) OVER alike AS goes
    FROM keyed WINDOW alike AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

"""DuckDB SQL reference implementations of selected queries, used in tests."""

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingled AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 1) + 1),
        lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3]))) AS shingle
    FROM worded WHERE len(words) > 0),
sized AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingled USING (doc_id) GROUP BY 1),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingled a JOIN shingled b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL),
links AS (
    SELECT shared.doc_id, other
    FROM shared JOIN sized a ON a.doc_id = shared.doc_id JOIN sized b ON b.doc_id = other
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, n AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sized.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sized.doc_id) AS n_links
FROM sized
"""

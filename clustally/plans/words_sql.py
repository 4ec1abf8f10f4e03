"""DuckDB reference SQL used to test the results of the word queries."""

WORDS = "words AS (SELECT doc_id, batch_no, unnest(split(text, ' ')) AS word FROM corpus_lines)"
_COUNTS = f"{WORDS}, counts AS (SELECT word, count(*) AS n FROM words GROUP BY word)"

DOC_TERM_COUNTS = (
    f"WITH {WORDS} SELECT doc_id, word, count(*) AS n FROM words GROUP BY ALL"
)

WORD_COUNTS = f"WITH {_COUNTS} SELECT * FROM counts"

SALTED_WORD_COUNTS = WORD_COUNTS

VOCABULARY_SIZE = f"WITH {_COUNTS} SELECT count(*) AS n_distinct_words FROM counts"

AVG_WORD_LENGTH = (
    f"WITH {_COUNTS} SELECT avg(length(word)) AS avg_word_length FROM counts"
)

CORPUS_STATS = f"""
WITH {_COUNTS}
SELECT (SELECT count(*) FROM corpus_lines) AS n_docs, count(*) AS n_distinct_words,
       avg(length(word)) AS avg_word_length
FROM counts"""

CORPUS_STATS_BY_GROUP = """
WITH levels AS (
    SELECT 'source' AS grain, lang, source, text FROM documents
    UNION ALL SELECT 'lang', lang, NULL, text FROM documents
    UNION ALL SELECT 'all', NULL, NULL, text FROM documents),
groups AS (
    SELECT grain, lang, source, count(*) AS n_docs,
           list_filter(flatten(list(split(coalesce(text, ''), ' '))), lambda w: w != '') AS words
    FROM levels GROUP BY grain, lang, source
    UNION ALL SELECT 'all', NULL, NULL, 0, [] WHERE NOT EXISTS (FROM documents))
SELECT grain, lang, source, n_docs, len(words) AS n_words,
       len(list_distinct(words)) AS n_distinct_words,
       list_avg(list_transform(list_distinct(words), lambda w: length(w))) AS avg_word_length
FROM groups"""

WORD_FREQUENCY_RANKS = f"""
WITH {_COUNTS}
SELECT *, row_number() OVER so_far AS place, sum(n) OVER so_far / sum(n) OVER () AS coverage
FROM counts WHERE word != '' WINDOW so_far AS (ORDER BY n DESC, word)"""

WORD_LENGTH_DISTRIBUTION = f"""
WITH {_COUNTS}
SELECT CAST(length(word) AS INT) AS word_length, count(*) AS n_distinct_words,
       CAST(sum(n) AS BIGINT) AS n_words, count(*) FILTER (n = 1) AS n_seen_once
FROM counts GROUP BY word_length"""

DOC_KEYWORDS = f"""
WITH {WORDS},
terms AS (SELECT doc_id, word, count(*) AS n FROM words WHERE word != '' GROUP BY ALL),
scored AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS n_docs,
           round(n * ln((SELECT count(*) FROM corpus_lines) / n_docs), 9) AS score
    FROM terms)
SELECT doc_id, CAST(row_number() OVER best_first AS INT) AS place, word, n, n_docs, score
FROM scored WINDOW best_first AS (PARTITION BY doc_id ORDER BY score DESC, word)
QUALIFY place <= 5"""

VOCABULARY_GROWTH = f"""
WITH {WORDS},
batches AS (SELECT DISTINCT batch_no AS upto FROM corpus_lines),
so_far AS (
    SELECT upto, word, count(*) AS n, min(batch_no) AS first_batch
    FROM batches JOIN words ON batch_no <= upto GROUP BY ALL)
SELECT upto AS batch_no,
       (SELECT count(*) FROM corpus_lines AS docs WHERE docs.batch_no <= upto) AS n_docs,
       CAST(sum(n) AS BIGINT) AS n_words, count(*) AS n_distinct_words,
       count(*) FILTER (first_batch = upto) AS n_new_words, avg(length(word)) AS avg_word_length
FROM so_far GROUP BY upto"""

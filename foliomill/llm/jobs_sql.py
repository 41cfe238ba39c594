"""Brute-force DuckDB reference queries for the exactly computable parts of corpus job results."""

from string import ascii_lowercase, ascii_uppercase

_WORDS_SQL = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BASE_LICENCE_PHRASES = f"""
WITH worded AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
phrases(label, phrase) AS (VALUES
    ('mit', ['under', 'the', 'mit', 'license']),
    ('apache-2', ['apache', 'license', 'version', '2']),
    ('cc-by-nc', ['cc', 'by', 'nc'])),
places AS (
    SELECT doc_id, label,
           unnest([i FOR i IN range(len(words)) IF words[i + 1 : i + len(phrase)] = phrase]) AS word
    FROM worded JOIN phrases ON list_has_all(words, phrase))
SELECT doc_id, max(len(words)) AS n_words, count(word) AS n_base,
       min(word) AS first_word, max(word) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""

EXACT_NEIGHBOURS = """
WITH pairs AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
           list_distance(asked.embedding::DOUBLE[], other.embedding::DOUBLE[]) AS score
    FROM embeddings AS asked JOIN embeddings AS other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 100 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id)::INT AS rank,
       vec_id, score
FROM pairs QUALIFY rank <= 10
"""

# Water-filling: for any set of exhausted sources, the remaining budget gives a lower bound on the
# words per unit of weight, so the query takes the maximum.
SOURCE_TARGETS = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source),
levels AS (
    SELECT (2 * sum(source_size) OVER rest - 0.5 * sum(source_size) OVER ()) / sum(weight) OVER rest
           AS level
    FROM sources WINDOW rest AS (ORDER BY source_size / weight DESC))
SELECT doc_id, size, source_size,
       least(2 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

BENCHMARK_OVERLAP = f"""
WITH worded AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (
    SELECT item_id::TEXT AS item, {_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item,
           unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0),
runs AS (
    SELECT doc_id, unnest([{{'place': i, 'phrase': words[i : i + width - 1]}}
                           FOR i IN range(1, len(words) - width + 2)], max_depth := 2)
    FROM worded, (SELECT DISTINCT width FROM items WHERE width > 0)),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + len(phrase))) AS word
    FROM runs JOIN windows USING (phrase))
SELECT doc_id, max(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

"""DuckDB reference queries that define the expected output of the corpus jobs."""

SUBSTRING_DEDUP_SQL = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM docs
), windows AS (
    SELECT doc_id, position, md5(string_agg(word, ' ') OVER ahead) AS content FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
), repeats AS (
    SELECT doc_id, position, true AS repeats FROM windows QUALIFY min(doc_id) OVER (PARTITION BY content) < doc_id
), judged AS (
    SELECT *, count(repeats) OVER (PARTITION BY doc_id ORDER BY position ROWS 49 PRECEDING) > 0 AS removed
    FROM words LEFT JOIN repeats USING (doc_id, position)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), '')) AS kept_sha256
FROM docs LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

_TERMS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_TERMS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_TERMS_SQL} AS words, least(len(words), 13) AS width FROM benchmark),
windows AS (
    SELECT item_id, width,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS content
    FROM items WHERE width > 0
), places AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS content
    FROM docs JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
), hits AS (
    SELECT doc_id, count(DISTINCT position) AS hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
    FROM (SELECT *, unnest(range(start, start + width)) AS position FROM places JOIN windows USING (content))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

SEARCH_SQL = f"""
WITH terms AS (SELECT doc_id, unnest({_TERMS_SQL}) AS term FROM documents),
asked AS (SELECT DISTINCT item_id, unnest({_TERMS_SQL}) AS term FROM benchmark),
corpus AS (SELECT count(DISTINCT doc_id) AS documents, count(*) AS terms FROM terms),
postings AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS n,
           count(*) OVER (PARTITION BY term) AS df
    FROM terms GROUP BY doc_id, term
), impacts AS (
    SELECT doc_id, term, floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
           * (1000000000 * tf // (1000 * tf + 8 * (10 + 90 * n * documents // terms))) AS impact
    FROM postings, corpus
), scores AS (
    SELECT item_id, doc_id, sum(impact)::BIGINT AS score FROM impacts JOIN asked USING (term) GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

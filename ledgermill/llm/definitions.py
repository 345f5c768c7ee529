"""Reference DuckDB SQL that the tests use to compute expected results for some of the queries."""

CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), items AS (
    SELECT id, words, least(len(words), 13) AS n FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT id AS item_id, unnest(list_transform(
        range(1, len(words) - n + 2), lambda i: array_to_string(words[i:i + n - 1], ' ')
    )) AS phrase
    FROM items
), places AS (
    SELECT id, n, unnest(range(1, len(words) - n + 2)) AS place, unnest(list_transform(
        range(1, len(words) - n + 2), lambda i: array_to_string(words[i:i + n - 1], ' ')
    )) AS phrase
    FROM worded JOIN (SELECT DISTINCT n FROM items) ON n <= len(words)
    WHERE NOT is_item
), hit_words AS (
    SELECT id, item_id::varchar AS item, unnest(range(place, place + n)) AS word
    FROM places JOIN windows USING (phrase)
), hits AS (
    SELECT id, count(DISTINCT word) AS hit, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
    coalesce(items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
    coalesce(20 * hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 100 AND first_id < page_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM payloads
"""

TEXT_COUNTS_SQL = r"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(
            string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS place,
        unnest(list_transform(range(1, len(words) - 3), lambda i: words[i:i + 4])) AS phrase
    FROM worded
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS word FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM worded LEFT JOIN covered USING (doc_id)
"""

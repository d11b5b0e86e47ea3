"""DuckDB SQL reference implementations of some corpus queries, not tuned for speed or skew."""

RANKED_DOCUMENTS = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id, text FROM benchmark
), terms AS (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
), counts AS (
    SELECT doc_id, term, count(*) AS n_times, sum(count(*)) OVER (PARTITION BY doc_id) AS length,
        count(*) OVER (PARTITION BY term) AS n_holding
    FROM terms
    WHERE doc_id IS NOT NULL
    GROUP BY doc_id, term
), impacts AS (
    SELECT doc_id, term, floor(1000 * ln((2 * n_docs + 2) / (2 * n_holding + 1)))::BIGINT AS weight,
        1000000000 * n_times // (1000 * n_times + 20 * (50 + 50 * length * n_docs // n_terms))
            AS impact
    FROM counts, (SELECT count(DISTINCT doc_id) AS n_docs, sum(n_times) AS n_terms FROM counts)
), scores AS (
    SELECT item_id, doc_id, sum(weight * impact)::BIGINT AS score
    FROM impacts JOIN (SELECT DISTINCT item_id, term FROM terms WHERE doc_id IS NULL) USING (term)
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
"""

# The ``quality_outliers`` columns that the two fixed rules depend on.
FIXED_QUALITY_RULES = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + ahead) AS n_repeats
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(5) AS t(ahead)
    GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeats, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

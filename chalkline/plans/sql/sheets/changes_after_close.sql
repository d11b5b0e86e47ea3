WITH entries AS (
    SELECT section_id, tab, student_name, score, true AS was_known
    FROM counted_scores WHERE term = 1
    UNION ALL BY NAME
    SELECT section_id, tab, student_name, score, received_at < '2025-02-01' AS was_known, recency
    FROM usable_score_edits WHERE term = 1
)
SELECT section_id, tab, student_name,
    first(score ORDER BY recency NULLS LAST) FILTER (was_known) AS score_at_close,
    first(score ORDER BY recency NULLS LAST) AS score_now,
    count(*) FILTER (NOT was_known) AS n_edits_after
FROM entries
GROUP BY ALL
HAVING score_at_close IS DISTINCT FROM score_now

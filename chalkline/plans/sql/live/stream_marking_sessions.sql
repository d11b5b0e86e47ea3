WITH pauses AS (
    SELECT *, edited_at > lag(edited_at) OVER (PARTITION BY editor_id ORDER BY edited_at)
        + INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT * FROM score_edits WHERE editor_id IS NOT NULL)
),
numbered AS (
    SELECT *,
        count(*) FILTER (after_pause) OVER (PARTITION BY editor_id ORDER BY edited_at) AS sitting
    FROM pauses
)
SELECT editor_id, min(edited_at) AS started_at, max(edited_at) AS ended_at, count(*) AS n_edits,
    count(*) FILTER (is_removal) AS n_removals
FROM numbered
GROUP BY editor_id, sitting

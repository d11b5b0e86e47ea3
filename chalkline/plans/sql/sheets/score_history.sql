WITH entries AS (
    SELECT section_id, tab, student_name, score FROM counted_scores
    UNION ALL BY NAME
    SELECT section_id, tab, student_name, score, edited_at, recency FROM usable_score_edits
),
changes AS (
    SELECT * FROM entries
    WINDOW entered AS (PARTITION BY section_id, tab, student_name ORDER BY recency DESC NULLS FIRST)
    QUALIFY row_number() OVER entered = 1 OR score IS DISTINCT FROM lag(score) OVER entered
)
SELECT section_id, tab, student_name, row_number() OVER versions::INT AS version_no, score,
    edited_at AS valid_from, lead(edited_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY section_id, tab, student_name ORDER BY recency DESC NULLS FIRST)

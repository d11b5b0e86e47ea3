SELECT section_id, student_name, ytd_overall,
    rank() OVER (PARTITION BY section_id ORDER BY round(ytd_overall, 9) DESC) AS section_rank,
    rank() OVER (ORDER BY round(ytd_overall, 9) DESC) AS overall_rank,
    cume_dist() OVER (ORDER BY round(ytd_overall, 9)) AS share_at_or_below
FROM join_terms
WHERE ytd_overall IS NOT NULL

SELECT DISTINCT edit_id,
    CASE WHEN regexp_full_match(column_label, 'C[0-9]{1,9}D[0-9]{1,9}') THEN 'day'
        WHEN column_label IN ('TestRev1', 'TestRev2', 'TestRev3') THEN 'review'
        WHEN regexp_full_match(column_label, 'Ch\. [0-9]{1,9}') THEN 'chapter'
        ELSE 'invalid' END AS label_kind,
    CASE label_kind WHEN 'day' THEN split_part(column_label[2:], 'D', 1)::INT
        WHEN 'review' THEN 0 END AS cycle_no,
    CASE label_kind WHEN 'day' THEN split_part(column_label, 'D', 2)::INT
        WHEN 'review' THEN 0 END AS day_no,
    CASE label_kind WHEN 'chapter' THEN column_label[5:]::INT END AS chapter_no,
    CASE WHEN cycle_no < 6 THEN 1 WHEN cycle_no >= 6 THEN 2
        WHEN chapter_no <= 8 THEN 3 WHEN chapter_no > 8 THEN 4 END AS quarter_no
FROM score_edits
WHERE tab IN ('Classwork', 'Homework')

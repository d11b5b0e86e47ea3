SELECT *, cycle_rank = 1 AND cycle_no <> 0 AS droppable
FROM rank_first

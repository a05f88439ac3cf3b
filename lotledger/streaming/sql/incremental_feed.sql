SELECT run_id, run_date, n.* EXCLUDE (run_seq) FROM run_new_cells n JOIN runs USING (run_seq)

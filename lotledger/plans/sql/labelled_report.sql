SELECT * EXCLUDE (reading, run_seq) FROM cells WHERE reading = 'whole'

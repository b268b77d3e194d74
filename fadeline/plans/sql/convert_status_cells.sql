-- uses: status_samples
SELECT * EXCLUDE (step_s, max_gap) FROM status_samples WHERE max_gap < 600

-- Newest run of experiment 1 (ties: smallest run_id).
SELECT run_id, run_name, status, start_time, model_uri FROM model_runs
WHERE experiment_id = '1' ORDER BY start_time DESC, run_id LIMIT 1

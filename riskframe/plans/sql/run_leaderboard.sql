-- Finished runs ranked by ROC AUC within each experiment.
SELECT experiment_id,
       CAST(row_number() OVER (PARTITION BY experiment_id ORDER BY roc_auc DESC NULLS LAST, start_time DESC, run_id) AS INTEGER) AS rank,
       run_id, run_name, roc_auc, accuracy, precision, recall, f1
FROM model_runs WHERE status = 'FINISHED'

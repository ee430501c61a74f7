SELECT run_id, algorithm, label, prediction, count(*)::BIGINT AS n FROM model_scores GROUP BY run_id, algorithm, label, prediction

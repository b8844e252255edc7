WITH done AS (
  SELECT * FROM model_runs WHERE status = 'FINISHED' AND test_mae IS NOT NULL AND NOT isnan(test_mae)
), seg AS (
  SELECT *, sum(CASE WHEN NOT candidate THEN 1 ELSE 0 END) OVER (ORDER BY started_at, run_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment
  FROM done
), marked AS (
  SELECT *, CASE WHEN segment > 0 THEN arg_min(run_id, (test_mae, started_at, run_id)) OVER (PARTITION BY segment
            ORDER BY started_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS after
  FROM seg
), last AS (SELECT arg_max(after, (started_at, run_id)) AS run_id FROM marked)
SELECT m.model, m.train_mae, m.test_mae, m.num_features, m.training_data_path, m.candidate
FROM model_runs m JOIN last USING (run_id)

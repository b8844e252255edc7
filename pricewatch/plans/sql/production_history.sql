WITH done AS (
  SELECT * FROM model_runs WHERE status = 'FINISHED' AND test_mae IS NOT NULL AND NOT isnan(test_mae)
), seg AS (
  SELECT *, sum(CASE WHEN NOT candidate THEN 1 ELSE 0 END) OVER (ORDER BY started_at, run_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment
  FROM done
), marked AS (
  SELECT *,
    min(test_mae) OVER (PARTITION BY segment ORDER BY started_at, run_id
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_min,
    CASE WHEN segment > 0 THEN arg_min(run_id, (test_mae, started_at, run_id)) OVER (PARTITION BY segment
         ORDER BY started_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS after
  FROM seg
)
SELECT run_id, started_at, candidate, test_mae,
       lag(after) OVER (ORDER BY started_at, run_id) AS production_before,
       CASE WHEN NOT candidate THEN true ELSE segment > 0 AND coalesce(test_mae < prior_min, false) END AS promoted,
       after AS production_after
FROM marked

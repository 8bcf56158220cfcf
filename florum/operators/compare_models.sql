-- Runs ranked by TEST accuracy, then weighted F1, then run id.
WITH test AS (SELECT * FROM saved_predictions WHERE dataset_type = 'TEST'),
truth AS (
    SELECT run_id, label AS k, count(*) AS n_k,
           sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) AS tp_k
    FROM test GROUP BY run_id, label),
predicted AS (SELECT run_id, prediction AS k, count(*) AS p_k FROM test GROUP BY run_id, prediction),
per_class AS (
    SELECT t.run_id, t.n_k, t.tp_k,
           CASE WHEN coalesce(p.p_k, 0) > 0 THEN t.tp_k / p.p_k ELSE 0 END AS prec,
           t.tp_k / t.n_k AS rec
    FROM truth t LEFT JOIN predicted p ON p.run_id = t.run_id AND p.k = t.k),
per_run AS (
    SELECT run_id, sum(tp_k) / sum(n_k) AS accuracy,
           sum(n_k * CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END)
               / sum(n_k) AS weighted_f1
    FROM per_class GROUP BY run_id),
models AS (SELECT run_id, min(model) AS model FROM test GROUP BY run_id)
SELECT CAST(row_number() OVER (ORDER BY r.accuracy DESC, r.weighted_f1 DESC, r.run_id) AS INTEGER)
           AS rank,
       r.run_id, m.model, r.accuracy, r.weighted_f1
FROM per_run r JOIN models m ON m.run_id = r.run_id

-- Accuracy and weighted precision, recall and F1 of every saved run and split.
WITH truth AS (
    SELECT run_id, dataset_type, label AS k, count(*) AS n_k,
           sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) AS tp_k
    FROM saved_predictions GROUP BY run_id, dataset_type, label),
predicted AS (
    SELECT run_id, dataset_type, prediction AS k, count(*) AS p_k
    FROM saved_predictions GROUP BY run_id, dataset_type, prediction),
per_class AS (
    SELECT t.run_id, t.dataset_type, t.n_k, t.tp_k,
           CASE WHEN coalesce(p.p_k, 0) > 0 THEN t.tp_k / p.p_k ELSE 0 END AS prec,
           t.tp_k / t.n_k AS rec
    FROM truth t LEFT JOIN predicted p
      ON p.run_id = t.run_id AND p.dataset_type = t.dataset_type AND p.k = t.k),
models AS (SELECT run_id, min(model) AS model FROM saved_predictions GROUP BY run_id)
SELECT c.run_id, m.model, c.dataset_type, CAST(sum(c.n_k) AS BIGINT) AS n,
       sum(c.tp_k) / sum(c.n_k) AS accuracy,
       sum(c.n_k * c.prec) / sum(c.n_k) AS weighted_precision,
       sum(c.n_k * c.rec) / sum(c.n_k) AS weighted_recall,
       sum(c.n_k * CASE WHEN c.prec + c.rec > 0 THEN 2 * c.prec * c.rec / (c.prec + c.rec)
                        ELSE 0 END) / sum(c.n_k) AS weighted_f1
FROM per_class c JOIN models m ON m.run_id = c.run_id
GROUP BY c.run_id, m.model, c.dataset_type

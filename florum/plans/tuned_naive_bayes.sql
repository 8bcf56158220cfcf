-- Tuned multinomial naive Bayes: smoothing chosen by 3-fold weighted F1 on TRAIN,
-- refitted on all TRAIN rows, every usable labelled row scored (softmax of scores).
WITH names AS (
    SELECT lower(trim(name, ' ' || chr(9))) AS name_key, min(accepted_name) AS class
    FROM (SELECT accepted_name, unnest(list_concat([accepted_name], aliases)) AS name FROM taxa)
    WHERE lower(trim(name, ' ' || chr(9))) <> ''
    GROUP BY 1),
usable AS (
    SELECT s.specimen_id, s.species, n.class, s.sepal_length, s.sepal_width, s.petal_length,
           s.petal_width
    FROM specimens s JOIN names n ON lower(trim(s.species, ' ' || chr(9))) = n.name_key
    WHERE s.sepal_length IS NOT NULL AND s.sepal_width IS NOT NULL
      AND s.petal_length IS NOT NULL AND s.petal_width IS NOT NULL),
labels AS (
    SELECT class, row_number() OVER (ORDER BY count(*) DESC, class) - 1 AS label
    FROM usable GROUP BY class),
bounds AS (
    SELECT min(sepal_length) AS a1, max(sepal_length) AS b1, min(sepal_width) AS a2,
           max(sepal_width) AS b2, min(petal_length) AS a3, max(petal_length) AS b3,
           min(petal_width) AS a4, max(petal_width) AS b4
    FROM usable),
rows_ AS (
    SELECT row_number() OVER () AS rid, u.specimen_id, u.species, l.label, u.sepal_length,
           u.sepal_width, u.petal_length, u.petal_width,
           CASE WHEN ('0x' || substr(md5('split:42:' || CAST(u.specimen_id AS VARCHAR)), 1, 8))::BIGINT
                     % 10000 < 7000 THEN 'TRAIN' ELSE 'TEST' END AS dataset_type,
           ('0x' || substr(md5('fold:42:' || CAST(u.specimen_id AS VARCHAR)), 1, 8))::BIGINT % 3
               AS fold,
           CASE WHEN b1 > a1 THEN (u.sepal_length - a1) / (b1 - a1) ELSE 0.5 END AS x1,
           CASE WHEN b2 > a2 THEN (u.sepal_width - a2) / (b2 - a2) ELSE 0.5 END AS x2,
           CASE WHEN b3 > a3 THEN (u.petal_length - a3) / (b3 - a3) ELSE 0.5 END AS x3,
           CASE WHEN b4 > a4 THEN (u.petal_width - a4) / (b4 - a4) ELSE 0.5 END AS x4
    FROM usable u JOIN labels l ON l.class = u.class, bounds),
train AS (SELECT * FROM rows_ WHERE dataset_type = 'TRAIN'),
candidates AS (SELECT * FROM (VALUES (0, 0.1), (1, 1.0), (2, 5.0)) t(position, smoothing)),
folds AS (SELECT * FROM (VALUES (0), (1), (2)) t(f)),
fitting AS (
    SELECT f.f, t.label, count(*) AS n, sum(x1) AS s1, sum(x2) AS s2, sum(x3) AS s3, sum(x4) AS s4
    FROM folds f JOIN train t ON t.fold <> f.f GROUP BY f.f, t.label),
fold_models AS (
    SELECT c.position, m.f, m.label,
           ln((m.n + c.smoothing) / (sum(m.n) OVER (PARTITION BY c.position, m.f)
               + count(*) OVER (PARTITION BY c.position, m.f) * c.smoothing)) AS lp,
           ln((m.s1 + c.smoothing) / (m.s1 + m.s2 + m.s3 + m.s4 + 4 * c.smoothing)) AS w1,
           ln((m.s2 + c.smoothing) / (m.s1 + m.s2 + m.s3 + m.s4 + 4 * c.smoothing)) AS w2,
           ln((m.s3 + c.smoothing) / (m.s1 + m.s2 + m.s3 + m.s4 + 4 * c.smoothing)) AS w3,
           ln((m.s4 + c.smoothing) / (m.s1 + m.s2 + m.s3 + m.s4 + 4 * c.smoothing)) AS w4
    FROM candidates c, fitting m),
fold_scores AS (
    SELECT t.rid, t.label AS truth, t.fold, m.position, m.label AS k,
           m.lp + t.x1 * m.w1 + t.x2 * m.w2 + t.x3 * m.w3 + t.x4 * m.w4 AS score
    FROM train t JOIN fold_models m ON m.f = t.fold),
fold_predicted AS (
    SELECT rid, truth, fold, position, k AS prediction FROM (
        SELECT *, row_number() OVER (PARTITION BY rid, position ORDER BY score DESC, k) AS r
        FROM fold_scores) WHERE r = 1),
truth_counts AS (
    SELECT position, fold, truth AS k, count(*) AS n_k,
           sum(CASE WHEN prediction = truth THEN 1 ELSE 0 END) AS tp_k
    FROM fold_predicted GROUP BY 1, 2, 3),
pred_counts AS (
    SELECT position, fold, prediction AS k, count(*) AS p_k FROM fold_predicted GROUP BY 1, 2, 3),
per_class AS (
    SELECT t.position, t.fold, t.n_k,
           CASE WHEN coalesce(p.p_k, 0) > 0 THEN t.tp_k / p.p_k ELSE 0 END AS prec,
           t.tp_k / t.n_k AS rec
    FROM truth_counts t LEFT JOIN pred_counts p
      ON p.position = t.position AND p.fold = t.fold AND p.k = t.k),
fold_f1 AS (
    SELECT position, fold,
           sum(n_k * CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END)
               / sum(n_k) AS f1
    FROM per_class GROUP BY position, fold),
best AS (
    SELECT c.smoothing FROM candidates c JOIN fold_f1 f ON f.position = c.position
    GROUP BY c.position, c.smoothing ORDER BY sum(f.f1) / 3 DESC, c.position LIMIT 1),
final_stats AS (
    SELECT label, count(*) AS n, sum(x1) AS s1, sum(x2) AS s2, sum(x3) AS s3, sum(x4) AS s4
    FROM train GROUP BY label),
final_model AS (
    SELECT fs.label,
           ln((fs.n + b.smoothing) / (sum(fs.n) OVER () + count(*) OVER () * b.smoothing)) AS lp,
           ln((fs.s1 + b.smoothing) / (fs.s1 + fs.s2 + fs.s3 + fs.s4 + 4 * b.smoothing)) AS w1,
           ln((fs.s2 + b.smoothing) / (fs.s1 + fs.s2 + fs.s3 + fs.s4 + 4 * b.smoothing)) AS w2,
           ln((fs.s3 + b.smoothing) / (fs.s1 + fs.s2 + fs.s3 + fs.s4 + 4 * b.smoothing)) AS w3,
           ln((fs.s4 + b.smoothing) / (fs.s1 + fs.s2 + fs.s3 + fs.s4 + 4 * b.smoothing)) AS w4
    FROM final_stats fs, best b),
scores AS (
    SELECT r.rid, m.label AS k, m.lp + r.x1 * m.w1 + r.x2 * m.w2 + r.x3 * m.w3 + r.x4 * m.w4 AS score
    FROM rows_ r, final_model m),
shifted AS (
    SELECT rid, k, score, exp(score - max(score) OVER (PARTITION BY rid)) AS e FROM scores),
probabilities AS (
    SELECT rid, list(e / total ORDER BY k) AS probability
    FROM (SELECT *, sum(e) OVER (PARTITION BY rid) AS total FROM shifted) GROUP BY rid),
predicted AS (
    SELECT rid, k AS prediction FROM (
        SELECT rid, k, row_number() OVER (PARTITION BY rid ORDER BY score DESC, k) AS r FROM scores)
    WHERE r = 1)
SELECT r.specimen_id, r.species, CAST(r.label AS DOUBLE) AS label, r.sepal_length, r.sepal_width,
       r.petal_length, r.petal_width, CAST(p.prediction AS DOUBLE) AS prediction, pr.probability,
       r.dataset_type
FROM rows_ r JOIN predicted p ON p.rid = r.rid JOIN probabilities pr ON pr.rid = r.rid

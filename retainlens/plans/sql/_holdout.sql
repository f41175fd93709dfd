-- block: the hashed evaluation holdout and its measures over "scored" (holdout)
holdout AS (
  SELECT * FROM scored
  WHERE CAST(('0x' || substr(md5('split:' || member_id), 1, 8)) AS BIGINT) / 4294967296.0 < 0.2),
thresholds AS (SELECT CAST(30 + i AS DOUBLE) / 100.0::DOUBLE AS threshold FROM range(40) r(i)),
sweep AS (
  SELECT t.threshold,
         count(h.member_id) FILTER (
           WHERE CAST(h.churn_probability >= t.threshold AS INTEGER) = h.churned) AS correct,
         (SELECT count(*) FROM holdout) AS holdout
  FROM thresholds t LEFT JOIN holdout h ON TRUE GROUP BY t.threshold),
best AS (
  SELECT threshold, correct / holdout AS accuracy, correct, holdout FROM sweep
  WHERE holdout > 0 ORDER BY correct DESC, threshold ASC LIMIT 1),
auc AS (
  SELECT CASE WHEN sum(y) > 0 AND sum(1 - y) > 0 THEN
           (sum(CASE WHEN y = 1 THEN rnk ELSE 0 END) - sum(y) * (sum(y) + 1) / 2.0)
           / (sum(y) * sum(1 - y)) END AS auc,
         CAST(sum(y) AS BIGINT) AS positives, CAST(sum(1 - y) AS BIGINT) AS negatives
  FROM (SELECT churned AS y, avg(r) OVER (PARTITION BY churn_probability) AS rnk FROM (
          SELECT churned, churn_probability,
                 row_number() OVER (ORDER BY churn_probability, member_id) AS r FROM holdout))),
cells AS (
  SELECT count(*) FILTER (WHERE churned = 0 AND pred = 0) AS n00,
         count(*) FILTER (WHERE churned = 0 AND pred = 1) AS n01,
         count(*) FILTER (WHERE churned = 1 AND pred = 0) AS n10,
         count(*) FILTER (WHERE churned = 1 AND pred = 1) AS n11
  FROM (SELECT churned, CASE WHEN churn_probability >= coalesce((SELECT threshold FROM best), 0.5)
                             THEN 1 ELSE 0 END AS pred FROM holdout)),
per_class AS (
  SELECT '0' AS label, n00 + n10 AS predicted, n00 + n01 AS support, n00 AS hits,
         n00 + n01 + n10 + n11 AS total FROM cells
  UNION ALL
  SELECT '1', n01 + n11, n10 + n11, n11, n00 + n01 + n10 + n11 FROM cells),
class_rows AS (
  SELECT label, support, total,
         CASE WHEN predicted = 0 THEN 0.0 ELSE hits / predicted END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE hits / support END AS recall
  FROM per_class WHERE predicted + support > 0),
class_f1 AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                 ELSE 2.0 * precision * recall / (precision + recall) END AS f1
  FROM class_rows),
class_report AS (
  SELECT label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM class_f1
  UNION ALL
  SELECT 'accuracy', NULL, NULL, (n00 + n11) / (n00 + n01 + n10 + n11),
         CAST(n00 + n01 + n10 + n11 AS BIGINT) FROM cells WHERE n00 + n01 + n10 + n11 > 0
  UNION ALL
  SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST(max(total) AS BIGINT) FROM class_f1
  UNION ALL
  SELECT 'weighted avg', sum(precision * support) / max(total), sum(recall * support) / max(total),
         sum(f1 * support) / max(total), CAST(max(total) AS BIGINT) FROM class_f1)

-- Transactions present, corrected, added and removed at the end of every month in which anything arrived.
WITH months AS (
  SELECT DISTINCT date_trunc('month', timezone('UTC', arrived)) AS month
  FROM (SELECT ingested_at AS arrived FROM bank_txn UNION ALL SELECT changed_at FROM txn_correction)
), ordered AS (
  SELECT month, row_number() OVER (ORDER BY month) AS number, timezone('UTC', month + INTERVAL 1 MONTH) AS ending FROM months
), landed AS (
  SELECT number, txn_id FROM ordered JOIN bank_txn ON ingested_at < ending GROUP BY ALL
), feed AS (
  SELECT number, txn_id, arg_max(op, (changed_at, change_id)) FILTER (op IN ('D', 'I')) AS presence
  FROM ordered JOIN txn_correction ON changed_at < ending GROUP BY number, txn_id
), present AS (
  SELECT number, txn_id, f.txn_id IS NOT NULL AS corrected
  FROM landed l FULL JOIN feed f USING (number, txn_id)
  WHERE coalesce(f.presence = 'I', l.txn_id IS NOT NULL)
), compared AS (
  SELECT coalesce(now.number, before.number + 1) AS number, count(now.txn_id) AS present, count(*) FILTER (now.corrected) AS corrected,
    count(*) FILTER (before.txn_id IS NULL) AS added, count(*) FILTER (now.txn_id IS NULL) AS removed
  FROM present now FULL JOIN present before ON now.txn_id = before.txn_id AND now.number = before.number + 1
  GROUP BY ALL
)
SELECT CAST(month + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS month_end, present, corrected, added, removed
FROM compared JOIN ordered USING (number)

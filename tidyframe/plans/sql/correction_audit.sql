-- Transactions that the correction feed added, removed or altered, and how.
-- A transaction's columns before and after are compared as text; changes fold into the last delete
-- or insert, the last insert and the last update or insert.
WITH before AS (
  SELECT * FROM bank_txn QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC, load_batch DESC,
    account_id DESC NULLS LAST, customer_id DESC NULLS LAST, branch_name DESC NULLS LAST, currency DESC NULLS LAST, amount DESC NULLS LAST, unit_price DESC NULLS LAST, fee_amount DESC NULLS LAST, txn_date DESC NULLS LAST, posted_at DESC NULLS LAST, channel DESC NULLS LAST, description DESC NULLS LAST) = 1
), feed AS (
  SELECT txn_id,
    arg_max(op, (changed_at, change_id)) FILTER (op IN ('D', 'I')) AS last_presence,
    bool_or(op = 'D') AS deleted,
    arg_max({'v': customer_id}, (changed_at, change_id)) FILTER (op = 'I') AS inserted,
    arg_max({'branch_name': branch_name, 'currency': currency, 'amount': amount, 'txn_date': txn_date}, (changed_at, change_id)) FILTER (op IN ('U', 'I')) AS updated
  FROM txn_correction GROUP BY txn_id
), joined AS (
  SELECT f.txn_id, b.txn_id IS NOT NULL AS there, coalesce(f.last_presence = 'I', b.txn_id IS NOT NULL) AS here,
    b.amount AS old_amount, CASE WHEN f.updated IS NOT NULL THEN f.updated.amount ELSE b.amount END AS new_amount,
    list_filter([
      CASE WHEN f.deleted AND b.account_id IS NOT NULL THEN 'account_id' END,
      CASE WHEN b.customer_id IS DISTINCT FROM (CASE WHEN f.inserted IS NOT NULL THEN f.inserted.v ELSE b.customer_id END) THEN 'customer_id' END,
      CASE WHEN f.updated IS NOT NULL AND b.branch_name IS DISTINCT FROM f.updated.branch_name THEN 'branch_name' END,
      CASE WHEN f.updated IS NOT NULL AND b.currency IS DISTINCT FROM f.updated.currency THEN 'currency' END,
      CASE WHEN f.updated IS NOT NULL AND b.amount IS DISTINCT FROM f.updated.amount THEN 'amount' END,
      CASE WHEN f.deleted AND b.unit_price IS NOT NULL THEN 'unit_price' END,
      CASE WHEN f.deleted AND b.fee_amount IS NOT NULL THEN 'fee_amount' END,
      CASE WHEN f.updated IS NOT NULL AND b.txn_date IS DISTINCT FROM f.updated.txn_date THEN 'txn_date' END,
      CASE WHEN f.deleted AND b.posted_at IS NOT NULL THEN 'posted_at' END,
      CASE WHEN f.deleted AND b.channel IS NOT NULL THEN 'channel' END,
      CASE WHEN f.deleted AND b.description IS NOT NULL THEN 'description' END,
      CASE WHEN f.deleted THEN 'ingested_at' END,
      CASE WHEN f.deleted THEN 'load_batch' END], lambda x: x IS NOT NULL) AS names
  FROM feed f LEFT JOIN before b USING (txn_id)
)
SELECT txn_id,
  CASE WHEN there AND here THEN 'changed' WHEN here THEN 'added' ELSE 'removed' END AS change_type,
  CASE WHEN there AND here THEN names ELSE [] END AS changed_columns,
  CASE WHEN there THEN old_amount END AS amount_before,
  CASE WHEN here THEN new_amount END AS amount_after
FROM joined WHERE (there OR here) AND NOT (there AND here AND len(names) = 0)

-- Monthly totals per region, in US dollars, of the corrected transactions.
-- Columns that need not be filled get a value, so that the rules pass them.
WITH before AS (
  SELECT * FROM bank_txn
  QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at DESC, load_batch DESC,
    account_id DESC NULLS LAST, customer_id DESC NULLS LAST, branch_name DESC NULLS LAST, currency DESC NULLS LAST, amount DESC NULLS LAST, unit_price DESC NULLS LAST, fee_amount DESC NULLS LAST, txn_date DESC NULLS LAST, posted_at DESC NULLS LAST, channel DESC NULLS LAST, description DESC NULLS LAST) = 1
), feed AS (
  SELECT txn_id,
    arg_max(op, (changed_at, change_id)) FILTER (op IN ('D', 'I')) AS last_presence,
    bool_or(op = 'D') AS deleted,
    arg_max({'v': customer_id}, (changed_at, change_id)) FILTER (op = 'I') AS inserted,
    arg_max({'branch_name': branch_name, 'currency': currency, 'amount': amount, 'txn_date': txn_date}, (changed_at, change_id)) FILTER (op IN ('U', 'I')) AS updated
  FROM txn_correction GROUP BY txn_id
), corrected AS (
  SELECT txn_id, coalesce(b.account_id, 0) AS account_id,
    CASE WHEN f.inserted IS NOT NULL THEN f.inserted.v WHEN NOT coalesce(f.deleted, false) THEN b.customer_id END AS customer_id,
    CASE WHEN f.updated IS NOT NULL THEN f.updated.branch_name ELSE b.branch_name END AS branch_name,
    CASE WHEN f.updated IS NOT NULL THEN f.updated.currency ELSE b.currency END AS currency,
    CASE WHEN f.updated IS NOT NULL THEN f.updated.amount ELSE b.amount END AS amount,
    CASE WHEN coalesce(f.deleted, false) THEN 0 ELSE coalesce(b.unit_price, 0) END AS unit_price,
    CASE WHEN coalesce(f.deleted, false) THEN 0 ELSE coalesce(b.fee_amount, 0) END AS fee_amount,
    CASE WHEN f.updated IS NOT NULL THEN f.updated.txn_date ELSE b.txn_date END AS txn_date,
    coalesce(b.posted_at, now()) AS posted_at, '' AS channel, '' AS description, coalesce(b.ingested_at, now()) AS ingested_at, '' AS load_batch
  FROM before b FULL JOIN feed f USING (txn_id)
  WHERE coalesce(f.last_presence = 'I', b.txn_id IS NOT NULL)
), bank_txn AS (
  FROM corrected
), rates AS (
  SELECT rate_date, currency, arg_max(usd_per_unit, published_at) AS usd_per_unit FROM fx_rate GROUP BY rate_date, currency
), priced AS (
  SELECT s.*, r.usd_per_unit, CAST(s.amount AS DOUBLE) * r.usd_per_unit AS amount_usd
  FROM {{clean_case_folded_currency}} s ASOF LEFT JOIN rates r ON s.currency = r.currency AND s.txn_date >= r.rate_date
), regions AS (
  SELECT upper(branch_name) AS branch_name, arg_min(region_name, branch_id) AS region_name FROM bank_branch GROUP BY ALL
)
SELECT "Year", "Month", region_name, count(*) AS txn_count, count(*) FILTER (usd_per_unit IS NULL) AS unconverted,
  coalesce(sum(amount_usd), 0) AS amount_usd
FROM priced LEFT JOIN regions USING (branch_name) GROUP BY ALL

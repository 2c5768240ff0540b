-- Quarantined transactions that pass the rules once well-known misspellings are mended, standardised.
-- The description carries a number and the old reasons through the clean-up, so equal rows stay apart.
WITH trimmed AS (
  SELECT *, regexp_replace(trim(amount, ' '), '^[+$]', '') AS plain FROM {{invalid_rows}}
), mended AS (
  SELECT txn_id, account_id, customer_id, branch_name, currency,
    CASE WHEN regexp_full_match(plain, '-?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?') THEN replace(plain, ',', '') ELSE plain END AS amount,
    unit_price, fee_amount,
    CASE WHEN regexp_full_match(txn_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN txn_date[7:10] || '-' || txn_date[4:5] || '-' || txn_date[1:2] ELSE txn_date END AS txn_date,
    posted_at, channel, description || chr(1) || row_number() OVER () || chr(1) || validation_errors AS description, ingested_at, load_batch
  FROM trimmed
), bank_txn AS (
  FROM mended
)
SELECT * REPLACE (trim(split_part(description, chr(1), 1), ' ') AS description), split_part(description, chr(1), 3) AS validation_errors
FROM {{clean_transactions}}

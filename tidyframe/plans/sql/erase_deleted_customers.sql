-- Rows read, erased and kept per table when deleted customers are erased.
WITH last_versions AS (
  SELECT upper(trim(customer_id, ' ')) AS code, is_deleted, updated_at, max(updated_at) OVER (PARTITION BY upper(trim(customer_id, ' '))) AS latest
  FROM bank_customer
), deleted AS (
  SELECT DISTINCT code FROM last_versions WHERE updated_at = latest AND is_deleted AND code <> ''
), closed AS (
  SELECT account_id FROM bank_account WHERE upper(trim(customer_id, ' ')) IN (FROM deleted)
), gone AS (
  SELECT txn_id FROM bank_txn WHERE upper(trim(customer_id, ' ')) IN (FROM deleted) OR account_id IN (FROM closed)
  UNION SELECT txn_id FROM txn_correction WHERE upper(trim(customer_id, ' ')) IN (FROM deleted)
), counted AS (
  SELECT 'bank_customer' AS table_name, count(*) AS rows_read, count(*) FILTER (upper(trim(customer_id, ' ')) IN (FROM deleted)) AS rows_erased FROM bank_customer
  UNION ALL SELECT 'bank_account', count(*), count(*) FILTER (upper(trim(customer_id, ' ')) IN (FROM deleted)) FROM bank_account
  UNION ALL SELECT 'bank_txn', count(*), count(*) FILTER (txn_id IN (FROM gone)) FROM bank_txn
  UNION ALL SELECT 'txn_correction', count(*), count(*) FILTER (txn_id IN (FROM gone)) FROM txn_correction
)
SELECT table_name, rows_read, rows_erased, rows_read - rows_erased AS rows_kept FROM counted

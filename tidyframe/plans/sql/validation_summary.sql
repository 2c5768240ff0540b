-- Run counts over bank_txn: rows read, distinct valid and invalid records, copies removed.
WITH distinct_records AS (
  SELECT txn_id, account_id, customer_id, branch_name, currency, amount, unit_price, fee_amount,
         txn_date, posted_at, channel, description, ingested_at, load_batch, count(*) AS copies
  FROM bank_txn
  GROUP BY ALL
), cleaned AS (
  SELECT *, regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g') AS date_text
  FROM distinct_records
), flagged AS (
  SELECT *,
    (txn_id IS NULL OR account_id IS NULL OR customer_id IS NULL OR branch_name IS NULL
      OR currency IS NULL OR amount IS NULL OR unit_price IS NULL OR fee_amount IS NULL
      OR txn_date IS NULL OR posted_at IS NULL OR channel IS NULL OR description IS NULL
      OR ingested_at IS NULL OR load_batch IS NULL) AS bad_null,
    (txn_date IS NOT NULL AND (
       NOT regexp_full_match(date_text, '(?s)[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?')
       OR try_cast(
            CASE
              WHEN regexp_full_match(regexp_extract(date_text, '^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2})?)?', 0), '[0-9]{4}')
                THEN regexp_extract(date_text, '^[0-9]{4}', 0) || '-01-01'
              WHEN regexp_full_match(regexp_extract(date_text, '^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2})?)?', 0), '[0-9]{4}-[0-9]{1,2}')
                THEN regexp_extract(date_text, '^[0-9]{4}-[0-9]{1,2}', 0) || '-01'
              ELSE regexp_extract(date_text, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}', 0)
            END AS DATE) IS NULL)) AS bad_date,
    (amount IS NOT NULL AND NOT regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?')) AS bad_format,
    (amount IS NOT NULL AND regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?')
      AND coalesce(try_cast(rtrim(amount, chr(10) || chr(13)) AS DOUBLE) < 0, false)) AS bad_negative_text,
    (coalesce(unit_price < 0, false)) AS bad_price,
    (coalesce(fee_amount < 0, false)) AS bad_fee,
    (customer_id IS NULL OR trim(customer_id, ' ') = '') AS bad_customer
  FROM cleaned
), judged AS (
  SELECT copies,
    (bad_null OR bad_date OR bad_format OR bad_negative_text OR bad_price OR bad_fee OR bad_customer) AS is_invalid
  FROM flagged
)
SELECT
  CAST(coalesce(sum(copies), 0) AS BIGINT) AS total_records,
  CAST(count(*) FILTER (WHERE NOT is_invalid) AS BIGINT) AS valid_records,
  CAST(count(*) FILTER (WHERE is_invalid) AS BIGINT) AS invalid_records,
  CAST(coalesce(sum(copies), 0) - count(*) AS BIGINT) AS duplicates_removed
FROM judged

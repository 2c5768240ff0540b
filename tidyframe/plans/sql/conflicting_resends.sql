-- Transaction ids landed more than once with differing content, and which columns differ.
WITH d AS (SELECT DISTINCT txn_id, account_id, customer_id, branch_name, currency, amount, unit_price, fee_amount, txn_date, posted_at, channel, description, ingested_at, load_batch FROM bank_txn)
SELECT txn_id, CAST(count(*) AS BIGINT) AS versions, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
  list_filter([CASE WHEN count(DISTINCT account_id) > 1 OR (count(account_id) > 0 AND count(account_id) < count(*)) THEN 'account_id' END, CASE WHEN count(DISTINCT customer_id) > 1 OR (count(customer_id) > 0 AND count(customer_id) < count(*)) THEN 'customer_id' END, CASE WHEN count(DISTINCT branch_name) > 1 OR (count(branch_name) > 0 AND count(branch_name) < count(*)) THEN 'branch_name' END, CASE WHEN count(DISTINCT currency) > 1 OR (count(currency) > 0 AND count(currency) < count(*)) THEN 'currency' END, CASE WHEN count(DISTINCT amount) > 1 OR (count(amount) > 0 AND count(amount) < count(*)) THEN 'amount' END, CASE WHEN count(DISTINCT CASE WHEN unit_price = 0 THEN 0.0 ELSE unit_price END) > 1 OR (count(unit_price) > 0 AND count(unit_price) < count(*)) THEN 'unit_price' END, CASE WHEN count(DISTINCT CASE WHEN fee_amount = 0 THEN 0.0 ELSE fee_amount END) > 1 OR (count(fee_amount) > 0 AND count(fee_amount) < count(*)) THEN 'fee_amount' END, CASE WHEN count(DISTINCT txn_date) > 1 OR (count(txn_date) > 0 AND count(txn_date) < count(*)) THEN 'txn_date' END, CASE WHEN count(DISTINCT posted_at) > 1 OR (count(posted_at) > 0 AND count(posted_at) < count(*)) THEN 'posted_at' END, CASE WHEN count(DISTINCT channel) > 1 OR (count(channel) > 0 AND count(channel) < count(*)) THEN 'channel' END, CASE WHEN count(DISTINCT description) > 1 OR (count(description) > 0 AND count(description) < count(*)) THEN 'description' END, CASE WHEN count(DISTINCT ingested_at) > 1 OR (count(ingested_at) > 0 AND count(ingested_at) < count(*)) THEN 'ingested_at' END, CASE WHEN count(DISTINCT load_batch) > 1 OR (count(load_batch) > 0 AND count(load_batch) < count(*)) THEN 'load_batch' END], lambda x: x IS NOT NULL) AS differing_columns
FROM d GROUP BY txn_id HAVING count(*) >= 2

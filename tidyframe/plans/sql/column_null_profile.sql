-- Nulls, blank strings and distinct values per bank_txn column.
SELECT 'txn_id' AS column_name, CAST(count(*) FILTER (WHERE txn_id IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT txn_id) AS BIGINT) AS distinct_count FROM bank_txn
UNION ALL SELECT 'account_id' AS column_name, CAST(count(*) FILTER (WHERE account_id IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT account_id) AS BIGINT) AS distinct_count FROM bank_txn
UNION ALL SELECT 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim(customer_id, ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_count FROM bank_txn
UNION ALL SELECT 'branch_name' AS column_name, CAST(count(*) FILTER (WHERE branch_name IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim(branch_name, ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT branch_name) AS BIGINT) AS distinct_count FROM bank_txn
UNION ALL SELECT 'currency' AS column_name, CAST(count(*) FILTER (WHERE currency IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim(currency, ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT currency) AS BIGINT) AS distinct_count FROM bank_txn
UNION ALL SELECT 'amount' AS column_name, CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim(amount, ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT amount) AS BIGINT) AS distinct_count FROM bank_txn
UNION ALL SELECT 'unit_price' AS column_name, CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT CASE WHEN unit_price = 0 THEN 0.0 ELSE unit_price END) AS BIGINT) AS distinct_count FROM bank_txn
UNION ALL SELECT 'fee_amount' AS column_name, CAST(count(*) FILTER (WHERE fee_amount IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT CASE WHEN fee_amount = 0 THEN 0.0 ELSE fee_amount END) AS BIGINT) AS distinct_count FROM bank_txn
UNION ALL SELECT 'txn_date' AS column_name, CAST(count(*) FILTER (WHERE txn_date IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim(txn_date, ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT txn_date) AS BIGINT) AS distinct_count FROM bank_txn
UNION ALL SELECT 'posted_at' AS column_name, CAST(count(*) FILTER (WHERE posted_at IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT posted_at) AS BIGINT) AS distinct_count FROM bank_txn
UNION ALL SELECT 'channel' AS column_name, CAST(count(*) FILTER (WHERE channel IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim(channel, ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT channel) AS BIGINT) AS distinct_count FROM bank_txn
UNION ALL SELECT 'description' AS column_name, CAST(count(*) FILTER (WHERE description IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim(description, ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT description) AS BIGINT) AS distinct_count FROM bank_txn
UNION ALL SELECT 'ingested_at' AS column_name, CAST(count(*) FILTER (WHERE ingested_at IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS blank_count, CAST(count(DISTINCT ingested_at) AS BIGINT) AS distinct_count FROM bank_txn
UNION ALL SELECT 'load_batch' AS column_name, CAST(count(*) FILTER (WHERE load_batch IS NULL) AS BIGINT) AS null_count, CAST(count(*) FILTER (WHERE trim(load_batch, ' ') = '') AS BIGINT) AS blank_count, CAST(count(DISTINCT load_batch) AS BIGINT) AS distinct_count FROM bank_txn

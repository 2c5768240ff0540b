-- Records that landed more than 24 hours after posting.
SELECT DISTINCT txn_id, posted_at, ingested_at, load_batch,
  CAST(epoch_us(ingested_at) - epoch_us(posted_at) AS DOUBLE) / 3600000000.0 AS lag_hours
FROM bank_txn
WHERE posted_at IS NOT NULL AND epoch_us(ingested_at) - epoch_us(posted_at) > 86400000000

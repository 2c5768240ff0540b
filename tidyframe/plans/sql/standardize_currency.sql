-- Every bank_txn row with currency-like columns reduced to capitals, digits, dots and minus signs.
SELECT txn_id, account_id, customer_id, branch_name, upper(regexp_replace(currency, '[^A-Z0-9.\-]', '', 'g')) AS currency, upper(regexp_replace(amount, '[^A-Z0-9.\-]', '', 'g')) AS amount,
  unit_price, upper(regexp_replace(CASE
      WHEN fee_amount IS NULL THEN NULL
      WHEN isnan(fee_amount) THEN 'NaN'
      WHEN fee_amount = 0 THEN '0.0'
      WHEN abs(fee_amount) >= 1e-3 AND abs(fee_amount) < 1e7 THEN
        CASE WHEN contains(CAST(fee_amount AS VARCHAR), '.') THEN CAST(fee_amount AS VARCHAR) ELSE CAST(fee_amount AS VARCHAR) || '.0' END
      WHEN contains(CAST(abs(fee_amount) AS VARCHAR), 'e') THEN
        (CASE WHEN fee_amount < 0 THEN '-' ELSE '' END)
        || CASE WHEN contains(split_part(CAST(abs(fee_amount) AS VARCHAR), 'e', 1), '.')
                THEN split_part(CAST(abs(fee_amount) AS VARCHAR), 'e', 1)
                ELSE split_part(CAST(abs(fee_amount) AS VARCHAR), 'e', 1) || '.0' END
        || 'E' || CAST(CAST(split_part(CAST(abs(fee_amount) AS VARCHAR), 'e', 2) AS INTEGER) AS VARCHAR)
      ELSE
        (CASE WHEN fee_amount < 0 THEN '-' ELSE '' END)
        || left(ltrim(replace(CAST(abs(fee_amount) AS VARCHAR), '.', ''), '0'), 1) || '.'
        || coalesce(nullif(rtrim(substr(ltrim(replace(CAST(abs(fee_amount) AS VARCHAR), '.', ''), '0'), 2), '0'), ''), '0')
        || 'E' || CAST(
             CASE WHEN split_part(CAST(abs(fee_amount) AS VARCHAR), '.', 1) <> '0'
                  THEN length(split_part(CAST(abs(fee_amount) AS VARCHAR), '.', 1)) - 1
                  ELSE -(length(split_part(CAST(abs(fee_amount) AS VARCHAR), '.', 2))
                         - length(ltrim(split_part(CAST(abs(fee_amount) AS VARCHAR), '.', 2), '0')) + 1)
             END AS VARCHAR)
    END, '[^A-Z0-9.\-]', '', 'g')) AS fee_amount, txn_date, posted_at, channel, description, ingested_at, load_batch
FROM bank_txn

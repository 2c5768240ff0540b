-- Valid distinct corrections, standardised, with calendar columns of the booking date.
WITH d AS (SELECT DISTINCT * FROM txn_correction)
SELECT change_id AS change_id, txn_id AS txn_id, trim(op, ' ') AS op, CAST(timezone('UTC', changed_at) AS DATE) AS changed_at, trim(customer_id, ' ') AS customer_id, upper(trim(branch_name, ' ')) AS branch_name, upper(regexp_replace(CAST(trim(currency, ' ') AS VARCHAR), '[^A-Z0-9.\-]', '', 'g')) AS currency, upper(regexp_replace(CAST(trim(amount, ' ') AS VARCHAR), '[^A-Z0-9.\-]', '', 'g')) AS amount, try_cast(
      CASE
        WHEN NOT regexp_full_match(regexp_replace(trim(txn_date, ' '), '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '(?s)[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?') THEN NULL
        WHEN regexp_full_match(regexp_replace(trim(txn_date, ' '), '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '[0-9]{4}') THEN regexp_replace(trim(txn_date, ' '), '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g') || '-01-01'
        WHEN regexp_full_match(regexp_replace(trim(txn_date, ' '), '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}') THEN regexp_replace(trim(txn_date, ' '), '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g') || '-01'
        ELSE regexp_extract(regexp_replace(trim(txn_date, ' '), '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}', 0)
      END AS DATE) AS txn_date, trim(reason, ' ') AS reason, CAST(year(try_cast(
      CASE
        WHEN NOT regexp_full_match(regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '(?s)[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?') THEN NULL
        WHEN regexp_full_match(regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '[0-9]{4}') THEN regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g') || '-01-01'
        WHEN regexp_full_match(regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}') THEN regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g') || '-01'
        ELSE regexp_extract(regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}', 0)
      END AS DATE)) AS INTEGER) AS "Year", CAST(month(try_cast(
      CASE
        WHEN NOT regexp_full_match(regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '(?s)[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?') THEN NULL
        WHEN regexp_full_match(regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '[0-9]{4}') THEN regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g') || '-01-01'
        WHEN regexp_full_match(regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}') THEN regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g') || '-01'
        ELSE regexp_extract(regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}', 0)
      END AS DATE)) AS INTEGER) AS "Month",
    CAST(quarter(try_cast(
      CASE
        WHEN NOT regexp_full_match(regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '(?s)[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?') THEN NULL
        WHEN regexp_full_match(regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '[0-9]{4}') THEN regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g') || '-01-01'
        WHEN regexp_full_match(regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}') THEN regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g') || '-01'
        ELSE regexp_extract(regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}', 0)
      END AS DATE)) AS INTEGER) AS "Quarter", CAST(weekofyear(try_cast(
      CASE
        WHEN NOT regexp_full_match(regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '(?s)[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?') THEN NULL
        WHEN regexp_full_match(regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '[0-9]{4}') THEN regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g') || '-01-01'
        WHEN regexp_full_match(regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}') THEN regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g') || '-01'
        ELSE regexp_extract(regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}', 0)
      END AS DATE)) AS INTEGER) AS "Week", CAST(day(try_cast(
      CASE
        WHEN NOT regexp_full_match(regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '(?s)[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?') THEN NULL
        WHEN regexp_full_match(regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '[0-9]{4}') THEN regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g') || '-01-01'
        WHEN regexp_full_match(regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}') THEN regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g') || '-01'
        ELSE regexp_extract(regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}', 0)
      END AS DATE)) AS INTEGER) AS "Day"
FROM d WHERE NOT ((change_id IS NULL OR txn_id IS NULL OR op IS NULL OR changed_at IS NULL OR customer_id IS NULL OR branch_name IS NULL OR currency IS NULL OR amount IS NULL OR txn_date IS NULL OR reason IS NULL) OR (txn_date IS NOT NULL AND try_cast(
      CASE
        WHEN NOT regexp_full_match(regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '(?s)[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?') THEN NULL
        WHEN regexp_full_match(regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '[0-9]{4}') THEN regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g') || '-01-01'
        WHEN regexp_full_match(regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}') THEN regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g') || '-01'
        ELSE regexp_extract(regexp_replace(txn_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}', 0)
      END AS DATE) IS NULL) OR (amount IS NOT NULL AND NOT regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?')) OR (amount IS NOT NULL AND regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?') AND coalesce(try_cast(rtrim(amount, chr(10) || chr(13)) AS DOUBLE) < 0, false)) OR (customer_id IS NULL OR trim(CAST(customer_id AS VARCHAR), ' ') = ''))

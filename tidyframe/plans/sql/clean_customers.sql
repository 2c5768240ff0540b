-- Valid distinct customer versions, standardised, with calendar columns of the birth date.
WITH d AS (SELECT DISTINCT * FROM bank_customer)
SELECT trim(customer_id, ' ') AS customer_id, trim(full_name, ' ') AS full_name, trim(email, ' ') AS email, trim(phone, ' ') AS phone, upper(trim(branch_name, ' ')) AS branch_name, trim(segment, ' ') AS segment, try_cast(
      CASE
        WHEN NOT regexp_full_match(regexp_replace(trim(birth_date, ' '), '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '(?s)[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?') THEN NULL
        WHEN regexp_full_match(regexp_replace(trim(birth_date, ' '), '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '[0-9]{4}') THEN regexp_replace(trim(birth_date, ' '), '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g') || '-01-01'
        WHEN regexp_full_match(regexp_replace(trim(birth_date, ' '), '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}') THEN regexp_replace(trim(birth_date, ' '), '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g') || '-01'
        ELSE regexp_extract(regexp_replace(trim(birth_date, ' '), '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}', 0)
      END AS DATE) AS birth_date, trim(kyc_status, ' ') AS kyc_status, is_deleted AS is_deleted, CAST(timezone('UTC', updated_at) AS DATE) AS updated_at, CAST(year(try_cast(
      CASE
        WHEN NOT regexp_full_match(regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '(?s)[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?') THEN NULL
        WHEN regexp_full_match(regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '[0-9]{4}') THEN regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g') || '-01-01'
        WHEN regexp_full_match(regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}') THEN regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g') || '-01'
        ELSE regexp_extract(regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}', 0)
      END AS DATE)) AS INTEGER) AS "Year", CAST(month(try_cast(
      CASE
        WHEN NOT regexp_full_match(regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '(?s)[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?') THEN NULL
        WHEN regexp_full_match(regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '[0-9]{4}') THEN regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g') || '-01-01'
        WHEN regexp_full_match(regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}') THEN regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g') || '-01'
        ELSE regexp_extract(regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}', 0)
      END AS DATE)) AS INTEGER) AS "Month",
    CAST(quarter(try_cast(
      CASE
        WHEN NOT regexp_full_match(regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '(?s)[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?') THEN NULL
        WHEN regexp_full_match(regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '[0-9]{4}') THEN regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g') || '-01-01'
        WHEN regexp_full_match(regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}') THEN regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g') || '-01'
        ELSE regexp_extract(regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}', 0)
      END AS DATE)) AS INTEGER) AS "Quarter", CAST(weekofyear(try_cast(
      CASE
        WHEN NOT regexp_full_match(regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '(?s)[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?') THEN NULL
        WHEN regexp_full_match(regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '[0-9]{4}') THEN regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g') || '-01-01'
        WHEN regexp_full_match(regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}') THEN regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g') || '-01'
        ELSE regexp_extract(regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}', 0)
      END AS DATE)) AS INTEGER) AS "Week", CAST(day(try_cast(
      CASE
        WHEN NOT regexp_full_match(regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '(?s)[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?') THEN NULL
        WHEN regexp_full_match(regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '[0-9]{4}') THEN regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g') || '-01-01'
        WHEN regexp_full_match(regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}') THEN regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g') || '-01'
        ELSE regexp_extract(regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}', 0)
      END AS DATE)) AS INTEGER) AS "Day"
FROM d WHERE NOT ((customer_id IS NULL OR full_name IS NULL OR email IS NULL OR phone IS NULL OR branch_name IS NULL OR segment IS NULL OR birth_date IS NULL OR kyc_status IS NULL OR is_deleted IS NULL OR updated_at IS NULL) OR (birth_date IS NOT NULL AND try_cast(
      CASE
        WHEN NOT regexp_full_match(regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '(?s)[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?') THEN NULL
        WHEN regexp_full_match(regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '[0-9]{4}') THEN regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g') || '-01-01'
        WHEN regexp_full_match(regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '[0-9]{4}-[0-9]{1,2}') THEN regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g') || '-01'
        ELSE regexp_extract(regexp_replace(birth_date, '^[\s\x00-\x1f\x7f]+|[\s\x00-\x1f\x7f]+$', '', 'g'), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}', 0)
      END AS DATE) IS NULL) OR (customer_id IS NULL OR trim(CAST(customer_id AS VARCHAR), ' ') = ''))

-- Each raw currency spelling with its standard and case-folded forms.
SELECT currency AS raw_currency,
  upper(regexp_replace(trim(currency, ' '), '[^A-Z0-9.\-]', '', 'g')) AS standardized,
  regexp_replace(upper(trim(currency, ' ')), '[^A-Z0-9.\-]', '', 'g') AS folded,
  CAST(count(*) AS BIGINT) AS records
FROM bank_txn GROUP BY currency

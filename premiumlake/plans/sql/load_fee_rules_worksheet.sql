SELECT DISTINCT CAST(trim(f[12]) AS INTEGER) AS months_late, TRY_CAST(trim(f[13]) AS DECIMAL(9,6)) AS rate
FROM (SELECT line_no, string_split(line, ',') AS f FROM fee_worksheet WHERE line_no > 2)
WHERE regexp_full_match(trim(f[12]), '[+-]?[0-9]+')

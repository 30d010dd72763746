WITH f AS (
  SELECT line_no, string_split(line, ',') AS f FROM fee_worksheet WHERE line_no > 2
), e AS (
  SELECT line_no, trim(f[5]) AS premium, strptime(trim(f[9]), '%m/%d/%Y')::DATE AS due,
         strptime(trim(f[10]), '%m/%d/%Y')::DATE AS paid, CAST(trim(f[12]) AS INTEGER) AS months_given,
         trim(f[14]) AS fee_given, trim(f[15]) AS amount_given
  FROM f WHERE regexp_full_match(trim(f[12]), '[+-]?[0-9]+')
), c AS (
  SELECT *, CAST(greatest(0,
        (year(paid) * 12 + month(paid)) - (year(due) * 12 + month(due))
        - CASE WHEN day(paid) < day(due) AND NOT (paid = last_day(paid) AND due = last_day(due)) THEN 1 ELSE 0 END)
      AS INTEGER) AS months_computed
  FROM e
)
SELECT line_no, months_computed,
       CAST(round(CAST(premium AS DECIMAL(18,2)) * CAST(0.005 * months_computed AS DECIMAL(9,6)), 2) AS DECIMAL(18,2)) AS fee_computed,
       CAST(fee_given AS DECIMAL(18,2)) AS fee_given, CAST(amount_given AS DECIMAL(18,2)) AS amount_given,
       coalesce(months_computed = months_given
         AND CAST(round(CAST(premium AS DECIMAL(18,2)) * CAST(0.005 * months_computed AS DECIMAL(9,6)), 2) AS DECIMAL(18,2)) = CAST(fee_given AS DECIMAL(18,2))
         AND CAST(premium AS DECIMAL(18,2)) + CAST(round(CAST(premium AS DECIMAL(18,2)) * CAST(0.005 * months_computed AS DECIMAL(9,6)), 2) AS DECIMAL(18,2)) = CAST(amount_given AS DECIMAL(18,2)), false) AS matches
FROM c

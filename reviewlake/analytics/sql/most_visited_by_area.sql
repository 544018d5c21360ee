-- The business with the most check-ins in each postal code.
SELECT postal_code, business_id AS b_id, name,
       coalesce(sum(len(string_split(nullif(date, ''), ','))), 0)::BIGINT AS n_visits
FROM raw_business JOIN raw_checkin USING (business_id)
WHERE postal_code IS NOT NULL
GROUP BY postal_code, business_id, name
QUALIFY row_number() OVER (PARTITION BY postal_code ORDER BY n_visits DESC, b_id) = 1

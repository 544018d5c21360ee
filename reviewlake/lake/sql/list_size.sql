-- The length of each check-in list.
SELECT business_id, coalesce(len(string_split(nullif(date, ''), ',')), 0)::INTEGER AS checkin_count
FROM raw_checkin

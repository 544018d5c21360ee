-- The tips after CSV, which cannot tell an empty string from null.
SELECT nullif(COLUMNS(*), '') FROM raw_tip

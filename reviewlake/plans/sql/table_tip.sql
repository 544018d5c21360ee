-- The tip table without its ids, whose values are not fixed.
SELECT nullif(COLUMNS(*), '') FROM raw_tip

-- The tips without their ids, whose values are not fixed.
SELECT * FROM raw_tip

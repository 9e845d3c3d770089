-- The distinct updates that meet every row rule, with their area.
WITH raw AS ${distinct_updates}
SELECT * FROM ${judged_rows} WHERE failed IS NULL

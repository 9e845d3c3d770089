SELECT row_no, check_name, id
FROM (UNPIVOT ${checked_rows} ON COLUMNS(* EXCLUDE (row_no, id)) INTO NAME check_name VALUE broken)
WHERE broken

SELECT row_no, id, step, kept_row_no FROM ${export_fates} WHERE step IS NOT NULL

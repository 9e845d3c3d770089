SELECT id, subset FROM ${split_homes}

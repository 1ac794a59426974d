SELECT * EXCLUDE (typed_value) FROM hier

SELECT * FROM combos

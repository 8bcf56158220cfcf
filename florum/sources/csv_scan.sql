-- The specimens table, every row and column unchanged (a CSV round trip keeps it whole).
SELECT * FROM specimens

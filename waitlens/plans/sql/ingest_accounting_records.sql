-- Well-formed accounting records.
SELECT * FROM clean

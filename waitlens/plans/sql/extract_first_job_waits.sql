-- First-job waits of every accounting year (the W expressions' `extracted`).
SELECT * FROM extracted

-- The published waits table W.
SELECT * FROM published_waits

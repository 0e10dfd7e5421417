-- Parsed period and status of each logged request.
{requests}
SELECT request_id, page, year, month, month_num, status FROM validated

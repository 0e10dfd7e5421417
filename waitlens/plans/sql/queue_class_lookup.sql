-- One current line per queue name: the highest line number wins.
SELECT l.queuename, l.class_user, l.class_own, l.line_no,
       (SELECT count(*) FROM queue_info q WHERE q.queuename = l.queuename) AS listed
FROM lookup l

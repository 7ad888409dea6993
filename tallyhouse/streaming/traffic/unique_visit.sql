-- The first entry to arrive per device and UTC day.
SELECT v.dt AS visit_date, p.* FROM views v JOIN dwd_page_log p ON p.seq = v.seq WHERE v.is_visit

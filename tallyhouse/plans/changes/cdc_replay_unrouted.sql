-- Changes that were unrouted in their day, and that the final rules route.
SELECT c.seq, c.table_name, c.change_type, r.sink_type, r.sink_table
FROM routed c JOIN final_rules r ON r.source_table = c.table_name AND r.operate_type = c.change_type
WHERE c.route = 'unrouted' AND r.sink_type IN ('kafka', 'hbase')

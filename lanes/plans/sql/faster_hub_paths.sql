-- The quickest path of each route through the hubs, by median times of legs and stays.
-- DuckDB SQL over views named after the tables; tries every path that passes no hub twice.
WITH RECURSIVE times AS (
    SELECT 'to hub' AS part, source AS a, main_hub AS b, date_diff('second', dispatch_dt, hub_receipt_dt) AS seconds FROM consignments
    UNION ALL SELECT 'stay', main_hub, main_hub, date_diff('second', hub_receipt_dt, hub_dispatch_dt) FROM consignments
    UNION ALL SELECT 'stay', via, via, date_diff('second', via_arrival_dt, via_dispatch_dt) FROM consignments WHERE via <> 'Direct'
    UNION ALL SELECT 'between', main_hub, via, date_diff('second', hub_dispatch_dt, via_arrival_dt) FROM consignments WHERE via <> 'Direct'
    UNION ALL SELECT 'from hub', via, destination, date_diff('second', via_dispatch_dt, dest_arrival_dt) FROM consignments WHERE via <> 'Direct'
    UNION ALL SELECT 'from hub', main_hub, destination, date_diff('second', hub_dispatch_dt, dest_arrival_dt) FROM consignments WHERE via = 'Direct'
), usual AS (
    SELECT part, a, b, floor(median(seconds))::BIGINT AS seconds FROM times WHERE seconds >= 0 AND a IS NOT NULL AND b IS NOT NULL GROUP BY part, a, b
), paths AS (
    SELECT l.a AS source, [l.b] AS hubs, l.seconds + s.seconds AS seconds FROM usual l JOIN usual s ON l.part = 'to hub' AND s.part = 'stay' AND s.a = l.b
    UNION ALL
    SELECT p.source, list_append(p.hubs, l.b), p.seconds + l.seconds + s.seconds
    FROM paths p JOIN usual l ON l.part = 'between' AND l.a = p.hubs[-1] AND NOT list_contains(p.hubs, l.b)
                 JOIN usual s ON s.part = 'stay' AND s.a = l.b
), best AS (
    SELECT p.source, l.b AS destination, array_to_string(p.hubs, ' → ') AS best_path, (p.seconds + l.seconds) / 3600.0 AS best_hours
    FROM paths p JOIN usual l ON l.part = 'from hub' AND l.a = p.hubs[-1]
    QUALIFY row_number() OVER (PARTITION BY p.source, l.b ORDER BY p.seconds + l.seconds, len(p.hubs), array_to_string(p.hubs, ' → ')) = 1
), routes AS (
    SELECT source, destination, count(*) AS consignments,
           floor(median(date_diff('second', dispatch_dt, dest_arrival_dt)) FILTER (WHERE dest_arrival_dt >= dispatch_dt)) / 3600.0 AS current_hours
    FROM consignments GROUP BY source, destination
)
SELECT r.source, r.destination, consignments, current_hours, best_path, best_hours
FROM routes r LEFT JOIN best b ON r.source = b.source AND r.destination = b.destination

-- Fewest target days at which each busy route reaches its target percentage.
-- DuckDB SQL over views named after the tables; tries every number of days in turn.
WITH cons AS (
    SELECT c.source, c.destination, coalesce(t.target_days, 5) AS target_days, coalesce(t.target_service_pct, 90.0) AS target_service_pct,
           coalesce(c.delivery_dt::DATE, DATE '2026-09-30') - c.booking_dt::DATE AS actual_days
    FROM consignments c LEFT JOIN route_targets t ON c.source = t.source AND c.destination = t.destination
), tried AS (
    SELECT source, destination, target_days, target_service_pct, n, count(*) AS volume,
           100.0 * count(*) FILTER (WHERE actual_days <= target_days) / count(*) AS actual_pct,
           100.0 * count(*) FILTER (WHERE actual_days <= n) / count(*) AS pct
    FROM cons CROSS JOIN range(1, 400) r(n) GROUP BY ALL HAVING count(*) >= 30
)
SELECT source, destination, any_value(volume) AS volume, target_days, target_service_pct, any_value(actual_pct) AS actual_pct,
       min(n) FILTER (WHERE pct >= target_service_pct) AS proposed_days, min(pct) FILTER (WHERE pct >= target_service_pct) AS proposed_pct
FROM tried GROUP BY source, destination, target_days, target_service_pct

-- Service percentage of all consignments under fixed targets of 2 to 10 days.
-- DuckDB SQL over views named after the tables; money and percentages rounded half to even.
WITH c AS (
    SELECT date_diff('day', CAST(booking_dt AS DATE), coalesce(CAST(delivery_dt AS DATE), DATE '2026-09-30')) AS actual_days
    FROM consignments
)
SELECT 'All' AS group_name, n AS target_days, count(*) AS volume, count(*) FILTER (WHERE actual_days > n) AS delayed,
       round_even((100.0 * (1 - count(*) FILTER (WHERE actual_days > n) / greatest(count(*), 1))) * 100, 0) / 100 AS service_pct,
       round_even((100.0 * count(*) FILTER (WHERE actual_days > n) / greatest(count(*), 1)) * 100, 0) / 100 AS delay_pct
FROM c, range(2, 11) r(n) GROUP BY n

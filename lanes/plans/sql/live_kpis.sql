-- One-row live KPI strip at the snapshot day.
-- DuckDB SQL over views named after the tables; money and percentages rounded half to even.
WITH tgt AS (
    SELECT source, destination, min(target_days) AS td, min(target_service_pct) AS tp
    FROM route_targets GROUP BY source, destination
), base AS (
    SELECT c.*, coalesce(t.td, 5) AS target_days, coalesce(t.tp, 90.0) AS target_service_pct,
           date_diff('day', CAST(c.booking_dt AS DATE), coalesce(CAST(c.delivery_dt AS DATE), DATE '2026-09-30')) AS actual_days,
           c.delivery_dt IS NOT NULL AS delivered
    FROM consignments c LEFT JOIN tgt t ON c.source = t.source AND c.destination = t.destination
), prepared AS (
    SELECT *, coalesce(actual_days > target_days, false) AS delayed FROM base
)
SELECT count(*) FILTER (WHERE CAST(booking_dt AS DATE) = DATE '2026-09-30') AS booked_today,
       coalesce(round_even((sum(weight_kg) FILTER (WHERE CAST(booking_dt AS DATE) = DATE '2026-09-30') / 1000.0) * 100, 0) / 100, 0.0) AS weight_booked_t,
       count(*) FILTER (WHERE CAST(delivery_dt AS DATE) = DATE '2026-09-30') AS delivered_today,
       CASE WHEN count(*) FILTER (WHERE CAST(delivery_dt AS DATE) = DATE '2026-09-30') > 0 THEN
         round_even((100.0 * count(*) FILTER (WHERE CAST(delivery_dt AS DATE) = DATE '2026-09-30' AND NOT delayed) / count(*) FILTER (WHERE CAST(delivery_dt AS DATE) = DATE '2026-09-30')) * 100, 0) / 100 END AS achieved_pct,
       count(*) FILTER (WHERE delivery_dt IS NULL) AS open_lrs
FROM prepared

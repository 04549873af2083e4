-- Service summary per monthly booking period.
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
), agg AS (
    SELECT date_trunc('month', CAST(booking_dt AS DATE))::DATE AS period_key, strftime(date_trunc('month', CAST(booking_dt AS DATE)), '%b %Y') AS period, count(*) AS volume, count(*) FILTER (WHERE delivered) AS delivered,
           count(*) FILTER (WHERE NOT delayed) AS on_track, count(*) FILTER (WHERE delayed) AS delayed,
           avg(target_days) AS td, avg(target_service_pct) AS tp, sum(weight_kg) AS w,
           avg(actual_days) FILTER (WHERE delivered) AS aad
    FROM prepared  GROUP BY ALL
)
SELECT * EXCLUDE (td, tp, w, aad, v0),
       CASE WHEN round_even((v0) * 100, 0) / 100 >= 0 THEN 'Meeting target' ELSE 'Below target' END AS status
FROM (
    SELECT *, round_even((td) * 100, 0) / 100 AS target_days, round_even((tp) * 100, 0) / 100 AS target_pct, round_even((w / 1000.0) * 100, 0) / 100 AS weight_t,
           round_even((aad) * 100, 0) / 100 AS avg_actual_days, round_even((100.0 * on_track / volume) * 100, 0) / 100 AS actual_pct,
           round_even((100.0 * on_track / volume - tp) * 100, 0) / 100 AS variation_pct, 100.0 * on_track / volume - tp AS v0,
           round_even((100.0 * delayed / volume) * 100, 0) / 100 AS delay_pct, round_even((aad - td) * 100, 0) / 100 AS variation_days
    FROM agg
)

-- Five-minute feature snapshots stated directly: every queue at every tick, each
-- measure a join of the tick to the queue's events in its time range.
WITH raw AS (
    SELECT event_id, trim(case_id) AS case_id, trim(queue_name) AS queue_name, event_type,
           epoch_us(event_time) AS x, epoch_us(sla_deadline) AS d, complexity,
           row_number() OVER (PARTITION BY event_id ORDER BY ingested_at, case_id NULLS FIRST,
               queue_name NULLS FIRST, event_type NULLS FIRST, event_time NULLS FIRST,
               complexity NULLS FIRST, sla_deadline NULLS FIRST) AS rn
    FROM case_event_log
),
e AS (
    SELECT * FROM raw WHERE rn = 1 AND queue_name IN (SELECT queue_name FROM work_queues)
),
b AS (
    SELECT (min(x) // 3600000000) * 3600000000 AS t0, max(x) AS t1 FROM e
),
ticks AS (
    SELECT unnest(range(t0, t1 + 1, 300000000)) AS t FROM b
),
grid AS (
    SELECT q.queue_name, q.sla_hours, q.max_agents, ticks.t FROM work_queues q CROSS JOIN ticks
),
firsts AS (
    SELECT queue_name, case_id,
           min(x) FILTER (WHERE event_type = 'ARRIVE') AS fa,
           min(x) FILTER (WHERE event_type = 'COMPLETE') AS fc
    FROM e GROUP BY queue_name, case_id
),
arrived AS (
    SELECT g.queue_name, g.t, count(*) AS n
    FROM grid g JOIN firsts f ON f.queue_name = g.queue_name AND f.fa <= g.t
    GROUP BY g.queue_name, g.t
),
completed AS (
    SELECT g.queue_name, g.t, count(*) AS n
    FROM grid g JOIN firsts f ON f.queue_name = g.queue_name AND f.fc <= g.t
    GROUP BY g.queue_name, g.t
),
win AS (
    SELECT g.queue_name, g.t,
           count(*) FILTER (WHERE e.event_type = 'COMPLETE' AND e.x >= g.t - 900000000) AS c15,
           count(*) FILTER (WHERE e.event_type = 'COMPLETE' AND e.x >= g.t - 1800000000) AS c30,
           count(*) FILTER (WHERE e.event_type = 'COMPLETE') AS c60,
           count(*) FILTER (WHERE e.event_type = 'START') AS s60,
           sum(CASE WHEN e.event_type <> 'ARRIVE' THEN 0
                    WHEN e.complexity = 'LOW' THEN 7
                    WHEN e.complexity = 'HIGH' THEN 18 ELSE 10 END) AS bl
    FROM grid g JOIN e ON e.queue_name = g.queue_name
                       AND e.x >= g.t - 3600000000 AND e.x <= g.t
    GROUP BY g.queue_name, g.t
),
press AS (
    SELECT g.queue_name, g.t, count(*) AS n
    FROM grid g JOIN e ON e.queue_name = g.queue_name AND e.event_type = 'ARRIVE'
                       AND e.x <= g.t AND e.d >= g.t
                       AND e.d <= g.t + CAST(round(g.sla_hours * 0.2 * 3600000000) AS BIGINT)
    GROUP BY g.queue_name, g.t
),
overdue AS (
    SELECT DISTINCT g.queue_name, g.t
    FROM grid g JOIN e a ON a.queue_name = g.queue_name AND a.event_type = 'ARRIVE'
                         AND a.x <= g.t AND a.d < g.t
    WHERE NOT EXISTS (
        SELECT 1 FROM e c
        WHERE c.queue_name = a.queue_name AND c.case_id = a.case_id
          AND c.event_type = 'COMPLETE' AND c.x <= g.t)
),
joined AS (
    SELECT g.*,
           CAST(greatest(0, coalesce(ar.n, 0) - coalesce(co.n, 0)) AS DOUBLE) AS wip,
           coalesce(w.c15, 0) AS c15, coalesce(w.c30, 0) AS c30, coalesce(w.c60, 0) AS c60,
           coalesce(w.s60, 0) AS s60, coalesce(w.bl, 0) AS bl, coalesce(p.n, 0) AS pr,
           o.t IS NOT NULL AS is_overdue
    FROM grid g
    LEFT JOIN arrived ar ON ar.queue_name = g.queue_name AND ar.t = g.t
    LEFT JOIN completed co ON co.queue_name = g.queue_name AND co.t = g.t
    LEFT JOIN win w ON w.queue_name = g.queue_name AND w.t = g.t
    LEFT JOIN press p ON p.queue_name = g.queue_name AND p.t = g.t
    LEFT JOIN overdue o ON o.queue_name = g.queue_name AND o.t = g.t
)
SELECT queue_name,
       to_timestamp(t // 1000000) AS snapshot_time,
       wip AS wip_count,
       CAST(c15 * 4 AS DOUBLE) AS throughput_15m,
       CAST(c30 * 2 AS DOUBLE) AS throughput_30m,
       CAST(c60 AS DOUBLE) AS throughput_60m,
       CASE WHEN max_agents = 0 THEN 0.0 ELSE round(least(1.0, s60 / max_agents), 4) END
           AS utilization_rate,
       round(least(1.0, pr / greatest(1.0, wip)), 4) AS time_pressure,
       round(bl / 10.0, 2) AS complexity_backlog,
       CAST(sla_hours AS DOUBLE) AS sla_hours,
       CAST((t // 3600000000) % 24 AS DOUBLE) AS hour_of_day,
       CAST(((t // 86400000000) + 3) % 7 AS DOUBLE) AS day_of_week,
       CASE WHEN ((t // 86400000000) + 3) % 7 >= 5 THEN 1.0 ELSE 0.0 END AS is_weekend,
       CAST(CASE WHEN is_overdue THEN 1 ELSE 0 END AS INTEGER) AS breach_label
FROM joined

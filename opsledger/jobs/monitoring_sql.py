"""Reference SQL (DuckDB dialect) for the monitoring jobs, used to check them.

Each constant states what one job returns, over the landed tables registered as
views under their own names. The statements are written independently of the
Spark plans (for instance outages from a lag and a next-Up lookup rather than
by counting Up samples), so agreement is evidence, not repetition.
"""

# Samples: one row per (instance, time) from the latest fetch, then the largest page.
SERIES_SAMPLES_CTE = """
exploded AS (
    SELECT page_id, device_id, datasource_id, instance_id, fetched_at,
           data.datapoints AS dp, unnest(data.time) AS t, unnest(data."values") AS v
    FROM series_pages
),
samples AS (
    SELECT device_id, datasource_id, instance_id,
           make_timestamp(t * 1000) AS ts,
           timezone('UTC', fetched_at) AS fetched_at,
           v[list_position(dp, 'idleInterval')] AS idle_interval,
           v[list_position(dp, 'average')] AS average,
           v[list_position(dp, 'PingLossPercent')] AS ping_loss_percent,
           v[list_position(dp, 'InOctets')] AS in_octets,
           v[list_position(dp, 'OutOctets')] AS out_octets,
           v[list_position(dp, 'InUtilizationPercent')] AS in_utilization_percent,
           v[list_position(dp, 'OutUtilizationPercent')] AS out_utilization_percent
    FROM exploded
    QUALIFY row_number() OVER (PARTITION BY instance_id, t ORDER BY fetched_at DESC, page_id DESC) = 1
),
samples_m AS (
    SELECT *, CAST(date_trunc('month', ts) AS DATE) AS month FROM samples
)
"""

SERIES_SAMPLES_SQL = "WITH " + SERIES_SAMPLES_CTE + """
SELECT device_id, datasource_id, instance_id, ts, fetched_at, idle_interval, average, ping_loss_percent,
       in_octets, out_octets, in_utilization_percent, out_utilization_percent
FROM samples
"""

SERIES_PAGE_AUDIT_SQL = """
WITH pages AS (
    SELECT request_id, device_id, instance_id, range_start, range_end, page_no, next_page_params,
           len(data.time) AS n, timezone('UTC', fetched_at) AS fetched_at,
           row_number() OVER (PARTITION BY request_id ORDER BY page_no) - 1 AS expected_no,
           max(page_no) OVER (PARTITION BY request_id) AS last_no
    FROM series_pages
)
SELECT request_id, min(device_id) AS device_id, min(instance_id) AS instance_id,
       min(range_start) AS range_start, min(range_end) AS range_end,
       count(*) AS pages, CAST(sum(coalesce(n, 0)) AS BIGINT) AS samples,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       bool_and(page_no = expected_no)
         AND count(*) FILTER (WHERE next_page_params IS NULL) = 1
         AND bool_or(page_no = last_no AND next_page_params IS NULL) AS complete
FROM pages
GROUP BY request_id
"""

# HostStatus samples with their Down flag.
HOST_SAMPLES_CTE = SERIES_SAMPLES_CTE + """,
host AS (
    SELECT device_id, instance_id, month, ts, idle_interval,
           NOT (idle_interval IS NULL
                OR coalesce(NOT isnan(TRY_CAST(idle_interval AS DOUBLE))
                            AND TRY_CAST(idle_interval AS DOUBLE) < 360, false)) AS down
    FROM samples_m
    WHERE instance_id IN (SELECT instance_id FROM device_instances WHERE lower(datasource_name) = 'hoststatus')
)
"""

DEVICE_AVAILABILITY_SQL = "WITH " + HOST_SAMPLES_CTE + """,
months AS (SELECT DISTINCT month FROM host),
stats AS (
    SELECT device_id, month, count(*) AS samples, count(*) FILTER (WHERE down) AS down_samples
    FROM host GROUP BY device_id, month
)
SELECT d.device_id, m.month, CAST(coalesce(s.samples, 0) AS BIGINT) AS samples,
       CAST(coalesce(s.down_samples, 0) AS BIGINT) AS down_samples,
       CASE WHEN s.samples > 0 THEN 100 - 100 * s.down_samples / s.samples END AS availability
FROM devices d CROSS JOIN months m
LEFT JOIN stats s ON s.device_id = d.device_id AND s.month = m.month
"""

STATUS_TIMELINE_SQL = "WITH " + HOST_SAMPLES_CTE + """
SELECT device_id, month, ts, idle_interval, CASE WHEN down THEN 'Down' ELSE 'Up' END AS status,
       row_number() OVER (PARTITION BY device_id, month ORDER BY ts, instance_id) AS seq
FROM host
"""

OUTAGES_CTE = HOST_SAMPLES_CTE + """,
ordered AS (
    SELECT *, lag(down) OVER (PARTITION BY device_id, month ORDER BY ts, instance_id) AS prev_down FROM host
),
starts AS (
    SELECT device_id, month, ts AS down_at FROM ordered WHERE down AND (prev_down IS NULL OR NOT prev_down)
),
bounds AS (
    SELECT st.device_id, st.month, st.down_at,
           (SELECT min(h.ts) FROM host h WHERE h.device_id = st.device_id AND h.month = st.month
                                            AND h.ts > st.down_at AND NOT h.down) AS next_up,
           (SELECT max(h.ts) FROM host h WHERE h.device_id = st.device_id AND h.month = st.month) AS last_ts
    FROM starts st
),
outages AS (
    SELECT device_id, month, down_at, coalesce(next_up, last_ts) AS up_at,
           (epoch_us(coalesce(next_up, last_ts)) - epoch_us(down_at)) // 1000000 AS secs,
           next_up IS NULL AS is_open
    FROM bounds
)
"""

DEVICE_OUTAGES_SQL = "WITH " + OUTAGES_CTE + """
SELECT device_id, month, down_at, up_at, CAST(secs AS BIGINT) AS duration_s,
       printf('%dd %dh %dm %ds', secs // 86400, (secs % 86400) // 3600, (secs % 3600) // 60, secs % 60) AS down_time,
       is_open
FROM outages
"""

OUTAGE_SUMMARY_SQL = "WITH " + OUTAGES_CTE + """
SELECT device_id, month,
       list(strftime(down_at, '%m/%d/%Y %H:%M:%S') || ' - ' || strftime(up_at, '%m/%d/%Y %H:%M:%S') || ' '
            || printf('%dd %dh %dm %ds', secs // 86400, (secs % 86400) // 3600, (secs % 3600) // 60, secs % 60)
            ORDER BY down_at) AS outages,
       count(*) AS outage_count, count(*) FILTER (WHERE is_open) AS open_outages,
       CAST(sum(secs) AS BIGINT) AS downtime_s
FROM outages
GROUP BY device_id, month
"""

PING_QUALITY_SQL = "WITH " + SERIES_SAMPLES_CTE + """,
ping AS (
    SELECT device_id, month,
           CASE WHEN isfinite(TRY_CAST(average AS DOUBLE)) THEN TRY_CAST(average AS DOUBLE) END AS latency,
           CASE WHEN isfinite(TRY_CAST(ping_loss_percent AS DOUBLE))
                THEN TRY_CAST(ping_loss_percent AS DOUBLE) END AS loss
    FROM samples_m
    WHERE instance_id IN (SELECT instance_id FROM device_instances WHERE lower(datasource_name) = 'ping')
)
SELECT device_id, month, avg(latency) AS average_latency, avg(loss) AS average_packet_loss,
       count(latency) AS latency_readings, count(loss) AS loss_readings
FROM ping GROUP BY device_id, month
"""

CHOSEN_INTERFACES_CTE = """
interfaces AS (
    SELECT DISTINCT device_id, instance_id, datasource_name, instance_name FROM device_instances
    WHERE lower(datasource_name) IN ('snmp64_if-', 'snmpif-')
),
chosen AS (
    SELECT * FROM interfaces i
    WHERE lower(datasource_name) = 'snmp64_if-'
       OR NOT EXISTS (SELECT 1 FROM interfaces j
                      WHERE j.device_id = i.device_id AND lower(j.datasource_name) = 'snmp64_if-')
)
"""

CHOSEN_INTERFACES_SQL = "WITH " + CHOSEN_INTERFACES_CTE + """
SELECT device_id, instance_id, datasource_name, instance_name FROM chosen
"""

DATASOURCE_INSTANCES_SQL = """
SELECT DISTINCT device_id, datasource_id, instance_id, instance_name
FROM device_instances WHERE lower(datasource_name) = 'ping'
"""

BANDWIDTH_CTE = SERIES_SAMPLES_CTE + "," + CHOSEN_INTERFACES_CTE + """,
ports AS (SELECT device_id, count(DISTINCT instance_id) AS ports FROM chosen GROUP BY device_id),
port_samples AS (
    SELECT device_id, month,
           CASE WHEN isfinite(TRY_CAST(out_octets AS DOUBLE)) THEN TRY_CAST(out_octets AS DOUBLE) END AS tx,
           CASE WHEN isfinite(TRY_CAST(in_octets AS DOUBLE)) THEN TRY_CAST(in_octets AS DOUBLE) END AS rx,
           CASE WHEN isfinite(TRY_CAST(out_utilization_percent AS DOUBLE))
                THEN TRY_CAST(out_utilization_percent AS DOUBLE) END AS tx_util,
           CASE WHEN isfinite(TRY_CAST(in_utilization_percent AS DOUBLE))
                THEN TRY_CAST(in_utilization_percent AS DOUBLE) END AS rx_util
    FROM samples_m WHERE instance_id IN (SELECT instance_id FROM chosen)
),
bandwidth AS (
    SELECT device_id, month, coalesce(sum(tx), 0) / 1048576 AS transmit_mb,
           coalesce(sum(rx), 0) / 1048576 AS receive_mb,
           avg(tx_util) AS transmit_utilization, avg(rx_util) AS receive_utilization
    FROM port_samples GROUP BY device_id, month
)
"""

INTERFACE_BANDWIDTH_SQL = "WITH " + BANDWIDTH_CTE + """,
months AS (SELECT DISTINCT month FROM samples_m)
SELECT p.device_id, m.month, p.ports, coalesce(b.transmit_mb, 0.0) AS transmit_mb,
       coalesce(b.receive_mb, 0.0) AS receive_mb, b.transmit_utilization, b.receive_utilization
FROM ports p CROSS JOIN months m
LEFT JOIN bandwidth b ON b.device_id = p.device_id AND b.month = m.month
"""

ALERT_STARTS_CTE = """
alert_starts AS (
    SELECT alert_id,
           min(timezone('UTC', started_at)) AS started_at,
           first(device_id ORDER BY started_at, device_id) AS device_id,
           CAST(date_trunc('month', min(timezone('UTC', started_at))) AS DATE) AS month,
           max(severity) AS max_severity
    FROM device_alerts GROUP BY alert_id
)
"""

ALERT_COUNTS_SQL = "WITH " + ALERT_STARTS_CTE + """,
months AS (SELECT DISTINCT month FROM alert_starts),
counts AS (
    SELECT device_id, month, count(*) AS alerts, count(*) FILTER (WHERE max_severity = 4) AS critical_alerts
    FROM alert_starts GROUP BY device_id, month
)
SELECT d.device_id, m.month, CAST(coalesce(c.alerts, 0) AS BIGINT) AS alerts,
       CAST(coalesce(c.critical_alerts, 0) AS BIGINT) AS critical_alerts
FROM devices d CROSS JOIN months m
LEFT JOIN counts c ON c.device_id = d.device_id AND c.month = m.month
"""

ALERT_LATEST_STATE_SQL = """
SELECT alert_id, device_id, instance_id, datasource_name, severity,
       timezone('UTC', started_at) AS started_at, timezone('UTC', cleared_at) AS cleared_at, message,
       timezone('UTC', fetched_at) AS fetched_at,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM device_alerts d WHERE d.alert_id = a.alert_id)) AS sightings,
       cleared_at IS NULL AS active
FROM device_alerts a
QUALIFY row_number() OVER (PARTITION BY alert_id
                           ORDER BY fetched_at DESC, cleared_at IS NOT NULL DESC, cleared_at DESC) = 1
"""

CUSTOMER_DEVICES_CTE = """
customer_devices AS (
    SELECT device_id, name, display_name FROM devices
    WHERE len(list_filter(inherited_properties, lambda p: p.name = 'cmdb.customer_code'
                                                  AND lower(trim(p.value)) = 'ktx')) > 0
      AND len(list_filter(system_properties, lambda p: p.name = 'system.staticgroups'
              AND list_has_any(string_split(p.value, ','),
                               ['Customers/KTX/Network/WAN', 'Customers/KTX/Network/Stores']))) > 0
)
"""

CUSTOMER_DEVICES_SQL = "WITH " + CUSTOMER_DEVICES_CTE + "SELECT * FROM customer_devices"

# Every metric of the report per device and month.
METRICS_CTE = BANDWIDTH_CTE + "," + ALERT_STARTS_CTE + """,
host AS (
    SELECT device_id, month,
           NOT (idle_interval IS NULL
                OR coalesce(NOT isnan(TRY_CAST(idle_interval AS DOUBLE))
                            AND TRY_CAST(idle_interval AS DOUBLE) < 360, false)) AS down
    FROM samples_m
    WHERE instance_id IN (SELECT instance_id FROM device_instances WHERE lower(datasource_name) = 'hoststatus')
),
availability AS (
    SELECT device_id, month, 100 - 100 * count(*) FILTER (WHERE down) / count(*) AS availability
    FROM host GROUP BY device_id, month
),
ping AS (
    SELECT device_id, month,
           avg(CASE WHEN isfinite(TRY_CAST(average AS DOUBLE)) THEN TRY_CAST(average AS DOUBLE) END) AS latency,
           avg(CASE WHEN isfinite(TRY_CAST(ping_loss_percent AS DOUBLE))
                    THEN TRY_CAST(ping_loss_percent AS DOUBLE) END) AS loss
    FROM samples_m
    WHERE instance_id IN (SELECT instance_id FROM device_instances WHERE lower(datasource_name) = 'ping')
    GROUP BY device_id, month
),
alerts AS (SELECT device_id, month, count(*) AS alerts FROM alert_starts GROUP BY device_id, month)
"""

REPORT_COLUMNS = """
       a.availability,
       coalesce(p.loss, 0.0) AS average_packet_loss,
       coalesce(p.latency, 0.0) AS average_latency,
       CAST(coalesce(al.alerts, 0) AS DOUBLE) AS alerts,
       coalesce(b.transmit_mb, 0.0) AS bandwidth_consumption_transmit,
       coalesce(b.receive_mb, 0.0) AS bandwidth_consumption_receive,
       coalesce(b.transmit_utilization, 0.0) AS bandwidth_utilization_transmit,
       coalesce(b.receive_utilization, 0.0) AS bandwidth_utilization_receive,
"""

REPORT_JOINS = """
LEFT JOIN availability a ON a.device_id = d.device_id AND a.month = m.month
LEFT JOIN ping p ON p.device_id = d.device_id AND p.month = m.month
LEFT JOIN alerts al ON al.device_id = d.device_id AND al.month = m.month
LEFT JOIN bandwidth b ON b.device_id = d.device_id AND b.month = m.month
"""

DEVICE_MONTHLY_METRICS_SQL = "WITH " + METRICS_CTE + """,
months AS (SELECT month FROM samples_m UNION SELECT month FROM alert_starts)
SELECT d.device_id, strftime(m.month, '%d_%m_%Y') || '_' || d.name AS report_id,
       CAST(m.month AS TIMESTAMP) AS report_date,""" + REPORT_COLUMNS + """
       d.name, d.display_name
FROM devices d CROSS JOIN months m""" + REPORT_JOINS

NETWORK_REPORT_SQL = "WITH " + METRICS_CTE + "," + CUSTOMER_DEVICES_CTE + """,
months AS (SELECT DATE '2024-01-01' AS month)
SELECT d.device_id, '01_01_2024_' || d.name AS report_id, 'Kestrel Trading' AS customer_name,
       TIMESTAMP '2024-01-01 00:00:00' AS report_date,""" + REPORT_COLUMNS + """
       d.name, d.display_name, TIMESTAMP '2024-02-01 06:00:00' AS data_time_stamp
FROM customer_devices d CROSS JOIN months m""" + REPORT_JOINS

LOAD_NETWORK_REPORTS_SQL = "WITH report AS (" + NETWORK_REPORT_SQL + """)
SELECT report_id, name AS report_name,
       to_json({'availability': availability, 'average_packet_loss': average_packet_loss,
                'average_latency': average_latency, 'alerts': alerts,
                'bandwidth_consumption_transmit': bandwidth_consumption_transmit,
                'bandwidth_consumption_receive': bandwidth_consumption_receive,
                'bandwidth_utilization_transmit': bandwidth_utilization_transmit,
                'bandwidth_utilization_receive': bandwidth_utilization_receive})::VARCHAR AS report_data,
       TIMESTAMP '2024-02-01 06:00:00' AS timestamp
FROM report
"""

ACTIVE_ALERTS_SQL = """
WITH seen AS (
    SELECT * FROM device_alerts WHERE fetched_at <= TIMESTAMPTZ '2024-03-01 00:00:00+00'
),
ranked AS (
    SELECT *, min(started_at) OVER (PARTITION BY alert_id) AS first_start,
           max(severity) OVER (PARTITION BY alert_id) AS top_severity,
           row_number() OVER (PARTITION BY alert_id ORDER BY fetched_at DESC, cleared_at IS NOT NULL DESC,
                              cleared_at DESC, device_id DESC, datasource_name DESC, severity DESC) AS rn
    FROM seen
)
SELECT device_id, alert_id, datasource_name, severity, top_severity AS max_severity,
       timezone('UTC', first_start) AS started_at, timezone('UTC', fetched_at) AS last_seen_at,
       (epoch_us(TIMESTAMPTZ '2024-03-01 00:00:00+00') - epoch_us(first_start)) / 3.6e9 AS open_hours
FROM ranked WHERE rn = 1 AND cleared_at IS NULL
"""

OUTAGE_ALERTS_SQL = "WITH outages AS (" + DEVICE_OUTAGES_SQL + "), " + ALERT_STARTS_CTE + """
SELECT o.device_id, o.down_at, o.up_at, o.duration_s, count(a.alert_id) AS alerts, max(a.max_severity) AS max_severity,
       arg_min(a.alert_id, (a.started_at, a.alert_id)) AS first_alert_id,
       min(epoch_us(a.started_at) - epoch_us(o.down_at)) // 1000000 AS alerted_after_s
FROM outages o LEFT JOIN alert_starts a ON a.device_id = o.device_id AND a.started_at BETWEEN o.down_at AND o.up_at
GROUP BY o.device_id, o.down_at, o.up_at, o.duration_s
"""

INTERFACE_PEAK_USAGE_SQL = "WITH " + SERIES_SAMPLES_CTE + "," + CHOSEN_INTERFACES_CTE + """,
readings AS (
    SELECT c.device_id, s.instance_id, s.month, list_transform([s.out_octets, s.in_octets, s.out_utilization_percent, s.in_utilization_percent],
           lambda x: CASE WHEN isfinite(TRY_CAST(x AS DOUBLE)) THEN TRY_CAST(x AS DOUBLE) END) AS r
    FROM samples_m s JOIN chosen c USING (instance_id)
), sorted AS (
    SELECT device_id, instance_id, month, count(*) AS samples, list_sort(list(r[1]) FILTER (r[1] IS NOT NULL)) AS a, list_sort(list(r[2]) FILTER (r[2] IS NOT NULL)) AS b,
           list_sort(list(r[3]) FILTER (r[3] IS NOT NULL)) AS c, list_sort(list(r[4]) FILTER (r[4] IS NOT NULL)) AS d
    FROM readings GROUP BY ALL
)
SELECT device_id, instance_id, month, samples, a[(95 * len(a) + 99) // 100] AS p95_out_octets, b[(95 * len(b) + 99) // 100] AS p95_in_octets,
       c[(95 * len(c) + 99) // 100] AS p95_out_utilization, d[(95 * len(d) + 99) // 100] AS p95_in_utilization
FROM sorted
"""


CUSTOMER_MONTHLY_REVIEW_SQL = "WITH availability AS (" + DEVICE_AVAILABILITY_SQL + "), outages AS (" + DEVICE_OUTAGES_SQL + "), alerts AS (" + ALERT_COUNTS_SQL + """),
owned AS (
    SELECT DISTINCT device_id, upper(trim(p.value)) AS customer_code
    FROM (SELECT device_id, unnest(inherited_properties) AS p FROM devices) WHERE p.name = 'cmdb.customer_code' AND trim(p.value) <> ''
), down AS (
    SELECT device_id, count(*) AS outages, sum(duration_s) AS downtime_s FROM outages WHERE month = DATE '2024-02-01' GROUP BY device_id
)
SELECT customer_code, DATE '2024-02-01' AS month, count(*) AS devices,
       CASE WHEN sum(samples) > 0 THEN 100 - 100 * sum(down_samples) / sum(samples) END AS availability,
       coalesce(sum(outages), 0)::BIGINT AS outages, coalesce(sum(downtime_s), 0)::BIGINT AS downtime_s,
       coalesce(sum(alerts), 0)::BIGINT AS alerts, coalesce(sum(critical_alerts), 0)::BIGINT AS critical_alerts,
       first(device_id ORDER BY downtime_s DESC, device_id) FILTER (outages > 0) AS worst_device_id
FROM owned LEFT JOIN (SELECT * FROM availability WHERE month = DATE '2024-02-01') USING (device_id)
LEFT JOIN down USING (device_id) LEFT JOIN (SELECT * FROM alerts WHERE month = DATE '2024-02-01') USING (device_id)
GROUP BY customer_code
"""


REFERENCE_SQL = {
    "customer_monthly_review": CUSTOMER_MONTHLY_REVIEW_SQL,
    "outage_alerts": OUTAGE_ALERTS_SQL,
    "interface_peak_usage": INTERFACE_PEAK_USAGE_SQL,
    "active_alerts": ACTIVE_ALERTS_SQL,
    "series_samples": SERIES_SAMPLES_SQL,
    "series_stream_landing": SERIES_SAMPLES_SQL,
    "series_page_audit": SERIES_PAGE_AUDIT_SQL,
    "device_availability": DEVICE_AVAILABILITY_SQL,
    "device_outages": DEVICE_OUTAGES_SQL,
    "outage_summary": OUTAGE_SUMMARY_SQL,
    "status_timeline": STATUS_TIMELINE_SQL,
    "ping_quality": PING_QUALITY_SQL,
    "interface_bandwidth": INTERFACE_BANDWIDTH_SQL,
    "alert_counts": ALERT_COUNTS_SQL,
    "alert_stream_counts": ALERT_COUNTS_SQL,
    "alert_latest_state": ALERT_LATEST_STATE_SQL,
    "customer_devices": CUSTOMER_DEVICES_SQL,
    "chosen_interfaces": CHOSEN_INTERFACES_SQL,
    "datasource_instances": DATASOURCE_INSTANCES_SQL,
    "device_monthly_metrics": DEVICE_MONTHLY_METRICS_SQL,
    "network_report": NETWORK_REPORT_SQL,
    "load_network_reports": LOAD_NETWORK_REPORTS_SQL,
}

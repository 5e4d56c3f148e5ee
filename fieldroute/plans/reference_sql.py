"""DuckDB SQL stating what several jobs return, used by the tests as an independent check.

Each constant is a complete query over views named after the input tables, with
the jobs' default parameters written in. Money is rounded through integer cents
(DuckDB divides decimals as doubles), so the checks compare exact decimals.
"""

AS_OF = "DATE '2026-07-20'"

# Building blocks, each a list of CTEs ending with a comma-free definition.
_ITEMS = f"""
h AS (
  SELECT recno AS header_recno, trim(branch) AS branch, trim(order_id) AS order_id,
         trim(customer_id) AS customer_id, trim(store_id) AS store_id, trim(rep_id) AS rep_id,
         CASE WHEN regexp_full_match(trim(order_date), '[0-9]{{8}}')
              THEN CAST(try_strptime(trim(order_date), '%Y%m%d') AS DATE) END AS order_date
  FROM order_headers WHERE trim(deleted) = '' AND trim(branch) = '01'),
l AS (
  SELECT recno AS line_recno, trim(branch) AS branch, trim(order_id) AS order_id,
         trim(product_id) AS product_id, quantity, amount
  FROM order_lines WHERE trim(deleted) = '' AND coalesce(trim(invoice_id), '') <> ''),
all_items AS (
  SELECT h.header_recno, l.line_recno, h.order_id, h.customer_id, h.store_id, h.rep_id, h.order_date,
         l.product_id, l.quantity, l.amount
  FROM h JOIN l ON h.branch = l.branch AND h.order_id = l.order_id WHERE h.order_date IS NOT NULL),
items AS (
  SELECT * FROM all_items WHERE order_date BETWEEN {AS_OF} - INTERVAL 12 MONTH AND {AS_OF}),
totals AS (
  SELECT customer_id, store_id, order_id, rep_id, max(order_date) AS order_date,
         sum(amount) AS order_value, count(DISTINCT product_id) AS distinct_products
  FROM items GROUP BY customer_id, store_id, order_id, rep_id),
metrics_raw AS (
  SELECT customer_id, store_id, CAST(sum(order_value) AS DECIMAL(28,2)) AS revenue_12m,
         CAST(sum(order_value) * 100 AS HUGEINT) AS cents, sum(distinct_products) AS mix_total,
         count(*) AS order_count, max(order_date) AS last_order
  FROM totals GROUP BY customer_id, store_id),
metrics AS (
  SELECT customer_id, store_id, revenue_12m,
         CAST(CAST(sign(cents) * ((2 * abs(cents) + 12) // 24) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(14,2))
           AS monthly_revenue,
         CAST(CAST((20 * mix_total + order_count) // (2 * order_count) AS DECIMAL(20,0)) * 0.1 AS DECIMAL(8,1))
           AS avg_mix,
         order_count, last_order
  FROM metrics_raw),
owners AS (
  SELECT customer_id, store_id, rep_id, order_id, order_date FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, store_id
                                 ORDER BY order_date DESC, order_id DESC, rep_id DESC) AS rn
    FROM totals WHERE order_date BETWEEN {AS_OF} - INTERVAL 120 DAY AND {AS_OF}) WHERE rn = 1)"""

_PORTFOLIO = _ITEMS + """,
c AS (
  SELECT recno, trim(customer_id) AS customer_id, trim(store_id) AS store_id, trim(name) AS name,
         trim(city) AS city, trim(latitude) AS latitude, trim(longitude) AS longitude,
         coalesce(trim(sales_class), '') AS sales_class, coalesce(trim(customer_type), '') AS customer_type,
         coalesce(trim(tax_id), '') AS tax_id, trim(blocked) AS blocked
  FROM customer_master WHERE trim(deleted) = '' AND trim(branch) = ''),
r AS (
  SELECT trim(rep_id) AS rep_id, trim(rep_name) AS rep_name, trim(territory) AS territory
  FROM rep_master WHERE trim(deleted) = '' AND trim(branch) = ''),
xc AS (
  SELECT DISTINCT trim(customer_id) AS customer_id, trim(store_id) AS store_id
  FROM routing_exclusions WHERE trim(kind) = 'customer'),
xt AS (
  SELECT DISTINCT trim(territory) AS territory
  FROM routing_exclusions WHERE trim(kind) = 'territory' AND territory IS NOT NULL),
port_rows AS (
  SELECT o.rep_id, r.rep_name, r.territory, c.customer_id, c.store_id, c.name, c.city, c.latitude, c.longitude,
         c.sales_class, c.customer_type, c.tax_id, m.monthly_revenue, m.avg_mix, m.revenue_12m, m.order_count,
         strftime(m.last_order, '%Y-%m-%d') AS last_order, '' AS last_visit, CAST(0 AS INTEGER) AS visit_count,
         c.recno
  FROM owners o
  JOIN c ON c.customer_id = o.customer_id AND c.store_id = o.store_id
  JOIN r ON r.rep_id = o.rep_id
  JOIN metrics m ON m.customer_id = o.customer_id AND m.store_id = o.store_id
  WHERE coalesce(c.blocked, '1') <> '1'
    AND coalesce(c.latitude, '') NOT IN ('', '0') AND coalesce(c.longitude, '') NOT IN ('', '0')
    AND NOT EXISTS (SELECT 1 FROM xc WHERE xc.customer_id = c.customer_id AND xc.store_id = c.store_id)
    AND coalesce(r.territory, '') <> ''
    AND NOT EXISTS (SELECT 1 FROM xt WHERE xt.territory = r.territory)),
portfolio AS (
  SELECT * EXCLUDE (recno),
         CAST(row_number() OVER (PARTITION BY rep_id ORDER BY revenue_12m DESC, customer_id, store_id, recno)
              AS INTEGER) AS rank
  FROM port_rows)"""

INVOICED_ORDER_ITEMS_SQL = "WITH " + _ITEMS + "\nSELECT * FROM items"

ORDER_TOTALS_SQL = "WITH " + _ITEMS + "\nSELECT * FROM totals"

CUSTOMER_METRICS_12M_SQL = "WITH " + _ITEMS + "\nSELECT * FROM metrics"

ACTIVE_CUSTOMERS_SQL = "WITH " + _ITEMS + f"""
SELECT DISTINCT customer_id, store_id FROM items
WHERE order_date BETWEEN {AS_OF} - INTERVAL 120 DAY AND {AS_OF}"""

LATEST_OWNER_SQL = "WITH " + _ITEMS + "\nSELECT * FROM owners"

CUSTOMER_PORTFOLIO_SQL = "WITH " + _PORTFOLIO + "\nSELECT * FROM portfolio"

REP_DIRECTORY_SQL = "WITH " + _PORTFOLIO + r"""
SELECT rep_id, rep_name, territory, regexp_replace(lower(territory), '\s+', '', 'g') AS territory_slug,
       count(*) AS customer_count
FROM portfolio GROUP BY rep_id, rep_name, territory"""

CUSTOMER_MONTHLY_REVENUE_SQL = "WITH " + _ITEMS + """
SELECT customer_id, store_id, strftime(order_date, '%Y-%m') AS month, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue,
       count(DISTINCT order_id) AS order_count, count(DISTINCT product_id) AS distinct_products
FROM all_items GROUP BY customer_id, store_id, month"""

OWNER_REVENUE_SPLIT_SQL = "WITH " + _PORTFOLIO + """
SELECT p.customer_id, p.store_id, p.rep_id,
       CAST(coalesce(sum(t.order_value) FILTER (WHERE t.rep_id = p.rep_id), 0) AS DECIMAL(28,2)) AS own_revenue,
       CAST(coalesce(sum(t.order_value) FILTER (WHERE t.rep_id <> p.rep_id), 0) AS DECIMAL(28,2)) AS other_revenue,
       count(DISTINCT t.rep_id) FILTER (WHERE t.rep_id <> p.rep_id) AS other_reps
FROM portfolio p LEFT JOIN totals t ON t.customer_id = p.customer_id AND t.store_id = p.store_id
GROUP BY p.customer_id, p.store_id, p.rep_id"""

REP_PORTFOLIO_KPIS_SQL = "WITH " + _PORTFOLIO + """
SELECT rep_id, count(*) AS customers, CAST(sum(revenue_12m) AS DECIMAL(38,2)) AS revenue_12m,
       CAST(sum(monthly_revenue) AS DECIMAL(24,2)) AS monthly_revenue, avg(CAST(avg_mix AS DOUBLE)) AS mean_mix,
       count(*) FILTER (WHERE sales_class = 'A') AS class_a, count(*) FILTER (WHERE sales_class = 'B') AS class_b,
       count(*) FILTER (WHERE sales_class = 'C') AS class_c,
       count(*) FILTER (WHERE sales_class NOT IN ('A', 'B', 'C')) AS class_none
FROM portfolio GROUP BY rep_id"""

TERRITORY_CLASS_BREAKDOWN_SQL = "WITH " + _PORTFOLIO + """
SELECT territory, sales_class, count(*) AS customers, count(DISTINCT city) AS cities,
       CAST(sum(revenue_12m) AS DECIMAL(38,2)) AS revenue_12m,
       count(*) / sum(count(*)) OVER (PARTITION BY territory) AS share
FROM portfolio GROUP BY territory, sales_class"""

CUSTOMER_GROUPS_BY_TAX_ROOT_SQL = "WITH " + _PORTFOLIO + """
SELECT substr(tax_id, 1, 8) AS root, count(*) AS stores, count(DISTINCT customer_id) AS codes,
       list_sort(list(DISTINCT rep_id)) AS reps, CAST(sum(revenue_12m) AS DECIMAL(38,2)) AS revenue_12m
FROM portfolio WHERE regexp_full_match(tax_id, '[0-9]{14}')
GROUP BY root HAVING count(*) >= 2"""

_MIX = _ITEMS + f""",
active AS (
  SELECT DISTINCT customer_id, store_id FROM items
  WHERE order_date BETWEEN {AS_OF} - INTERVAL 120 DAY AND {AS_OF}),
mix_items AS (
  SELECT i.* FROM items i JOIN active a ON a.customer_id = i.customer_id AND a.store_id = i.store_id),
pdesc AS (
  SELECT trim(product_id) AS product_id, coalesce(min(trim(description)), '') AS description
  FROM product_master WHERE trim(deleted) = '' AND trim(branch) = '' GROUP BY 1),
mix_sums AS (
  SELECT customer_id, store_id, product_id, sum(amount) AS value, CAST(sum(amount) * 100 AS HUGEINT) AS vc,
         CAST(sum(quantity) * 100 AS HUGEINT) AS qc, count(DISTINCT order_id) AS order_count
  FROM mix_items GROUP BY customer_id, store_id, product_id),
mix AS (
  SELECT m.customer_id, m.store_id, m.product_id, coalesce(d.description, '') AS description,
         CAST(CAST(sign(vc) * ((2 * abs(vc) + 12) // 24) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(14,2)) AS monthly_value,
         CAST(CAST(sign(qc) * ((2 * abs(qc) + 12) // 24) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(14,2))
           AS monthly_quantity,
         m.order_count,
         CAST(row_number() OVER (PARTITION BY m.customer_id, m.store_id ORDER BY m.value DESC, m.product_id)
              AS INTEGER) AS rank,
         m.value
  FROM mix_sums m LEFT JOIN pdesc d ON d.product_id = m.product_id)"""

_MIX_PORTFOLIO = _PORTFOLIO + _MIX[len(_ITEMS):]

CUSTOMER_PRODUCT_MIX_SQL = "WITH " + _MIX + "\nSELECT * EXCLUDE (value) FROM mix"

PORTFOLIO_PRODUCT_RECONCILIATION_SQL = "WITH " + _MIX_PORTFOLIO + """,
pk AS (SELECT customer_id, store_id, max(revenue_12m) AS revenue_12m FROM portfolio GROUP BY ALL),
ms AS (SELECT customer_id, store_id, CAST(sum(value) AS DECIMAL(28,2)) AS product_total,
              CAST(sum(monthly_value) * 12 AS DECIMAL(28,2)) AS rounded_total, count(*) AS product_count
       FROM mix GROUP BY ALL)
SELECT pk.customer_id, pk.store_id, pk.revenue_12m, coalesce(ms.product_total, 0) AS product_total,
       coalesce(ms.rounded_total, 0) AS rounded_total,
       CAST(pk.revenue_12m - coalesce(ms.product_total, 0) AS DECIMAL(29,2)) AS difference,
       CAST(coalesce(ms.rounded_total, 0) - pk.revenue_12m AS DECIMAL(29,2)) AS rounding_gap,
       coalesce(ms.product_count, 0) AS product_count
FROM pk LEFT JOIN ms USING (customer_id, store_id)"""

PRODUCT_PENETRATION_BY_TERRITORY_SQL = "WITH " + _MIX_PORTFOLIO + """,
pt AS (SELECT DISTINCT customer_id, store_id, territory FROM portfolio),
sz AS (SELECT territory, count(*) AS n FROM pt GROUP BY ALL)
SELECT pt.territory, mix.product_id, count(DISTINCT (mix.customer_id, mix.store_id)) AS buyers,
       CAST(sum(mix.monthly_value) AS DECIMAL(24,2)) AS monthly_value,
       count(DISTINCT (mix.customer_id, mix.store_id)) / max(sz.n) AS share
FROM mix JOIN pt USING (customer_id, store_id) JOIN sz USING (territory)
GROUP BY pt.territory, mix.product_id"""

UNKNOWN_PRODUCTS_IN_SALES_SQL = "WITH " + _ITEMS + """,
pm AS (SELECT trim(product_id) AS product_id, bool_or(trim(deleted) = '' AND trim(branch) = '') AS has_live
       FROM product_master GROUP BY 1)
SELECT i.product_id, CASE WHEN pm.product_id IS NULL THEN 'missing' ELSE 'deleted' END AS status,
       count(*) AS lines, count(DISTINCT (i.customer_id, i.store_id)) AS customers,
       CAST(sum(i.amount) AS DECIMAL(28,2)) AS amount
FROM items i LEFT JOIN pm ON pm.product_id = i.product_id
WHERE pm.has_live IS NULL OR NOT pm.has_live
GROUP BY i.product_id, status"""

ORDER_DATE_AUDIT_SQL = f"""
SELECT recno, trim(branch) AS branch, trim(order_id) AS order_id, order_date,
       CASE WHEN coalesce(trim(order_date), '') = '' THEN 'blank'
            WHEN NOT regexp_full_match(trim(order_date), '[0-9]{{8}}') THEN 'malformed'
            WHEN try_strptime(trim(order_date), '%Y%m%d') IS NULL THEN 'invalid'
            WHEN CAST(try_strptime(trim(order_date), '%Y%m%d') AS DATE) > {AS_OF} THEN 'future' END AS reason,
       coalesce(trim(deleted), '') = '' AS live
FROM order_headers WHERE reason IS NOT NULL"""

ORPHAN_ORDER_LINES_SQL = """
SELECT l.recno, trim(l.branch) AS branch, trim(l.order_id) AS order_id, trim(l.product_id) AS product_id, l.amount,
       coalesce(trim(l.invoice_id), '') <> '' AS invoiced, coalesce(trim(l.deleted), '') <> '' AS deleted
FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM order_headers h
                  WHERE trim(h.branch) = trim(l.branch) AND trim(h.order_id) = trim(l.order_id))"""

CROSS_BRANCH_ORDER_IDS_SQL = """
SELECT trim(order_id) AS order_id, list_sort(list(DISTINCT trim(branch))) AS branches, count(*) AS header_rows,
       count(*) FILTER (WHERE coalesce(trim(deleted), '') = '') AS live_rows,
       list_sort(list(DISTINCT concat_ws('_', customer_id, store_id))) AS customers
FROM order_headers GROUP BY 1 HAVING count(*) > 1"""

LATE_ORDER_ROWS_SQL = """
WITH h AS (
  SELECT recno, trim(order_id) AS order_id, trim(customer_id) AS customer_id, trim(store_id) AS store_id,
         CAST(try_strptime(trim(order_date), '%Y%m%d') AS DATE) AS order_date, row_stamp
  FROM order_headers
  WHERE trim(deleted) = '' AND trim(branch) = '01' AND regexp_full_match(trim(order_date), '[0-9]{8}'))
SELECT *, CAST(date_diff('day', order_date, CAST(row_stamp AS DATE)) AS INTEGER) AS delay_days
FROM h WHERE order_date IS NOT NULL AND date_diff('day', order_date, CAST(row_stamp AS DATE)) >= 7"""

DUPLICATE_CUSTOMER_RECORDS_SQL = """
SELECT trim(customer_id) AS customer_id, trim(store_id) AS store_id, count(*) AS rows,
       count(*) FILTER (WHERE coalesce(trim(deleted), '') = '' AND coalesce(trim(branch), '') = '') AS live_rows,
       list_sort(list(DISTINCT trim(branch))) AS branches, list_sort(list(DISTINCT trim(name))) AS names
FROM customer_master GROUP BY 1, 2 HAVING count(*) > 1"""

_VISITS = r"""
vraw AS (
  SELECT sheet, coalesce(trim(customer_id), '') AS customer_id, coalesce(trim(store_id), '') AS s0, visit_type,
         trim(check_in) AS ci, trim(check_out) AS co,
         row_number() OVER (PARTITION BY sheet, rep_name, visit_date, check_in, check_out, visit_type, notes,
                                         customer_id, store_id) AS copy_no
  FROM visit_log),
vstore AS (
  SELECT *, CASE WHEN contains(s0, '.')
                 THEN coalesce(CAST(CAST(round_even(TRY_CAST(s0 AS DOUBLE), 0) AS BIGINT) AS VARCHAR), s0)
                 ELSE s0 END AS s1
  FROM vraw),
vtime AS (
  SELECT sheet, customer_id, CASE WHEN length(s1) >= 4 THEN s1 ELSE lpad(s1, 4, '0') END AS store_id, visit_type,
         coalesce(try_strptime(ci, '%d/%m/%Y %H:%M'), try_strptime(ci, '%Y-%m-%d %H:%M:%S'),
                  CASE WHEN regexp_full_match(ci, '[0-9]+(\.[0-9]+)?')
                       THEN TIMESTAMP '1899-12-30' + to_seconds(CAST(round(CAST(ci AS DECIMAL(20,9)) * 86400) AS BIGINT))
                  END) AS check_in,
         coalesce(try_strptime(co, '%d/%m/%Y %H:%M'), try_strptime(co, '%Y-%m-%d %H:%M:%S'),
                  CASE WHEN regexp_full_match(co, '[0-9]+(\.[0-9]+)?')
                       THEN TIMESTAMP '1899-12-30' + to_seconds(CAST(round(CAST(co AS DECIMAL(20,9)) * 86400) AS BIGINT))
                  END) AS check_out, copy_no
  FROM vstore),
ingested AS (
  SELECT sheet, customer_id, store_id, visit_type, check_in, check_out,
         (epoch_us(check_out) - epoch_us(check_in)) / 60e6 AS minutes,
         CASE WHEN NOT starts_with(upper(coalesce(visit_type, '')), 'VISITA') THEN 'not_visit'
              WHEN customer_id = '' THEN 'no_customer'
              WHEN check_in IS NULL OR check_out IS NULL THEN 'bad_time'
              WHEN NOT ((epoch_us(check_out) - epoch_us(check_in)) / 60e6 BETWEEN 5 AND 180) THEN 'out_of_range'
              ELSE 'ok' END AS status, copy_no
  FROM vtime)"""

VISIT_LOG_INGEST_SQL = "WITH " + _VISITS + "\nSELECT * FROM ingested"

CUSTOMER_SERVICE_TIME_SQL = "WITH " + _PORTFOLIO + "," + _VISITS + """,
keys AS (SELECT DISTINCT customer_id || '_' || store_id AS customer_key FROM portfolio)
SELECT customer_id || '_' || store_id AS customer_key, CAST(round_even(avg(minutes), 0) AS INTEGER) AS minutes,
       count(*) AS visit_count
FROM ingested WHERE status = 'ok' AND customer_id || '_' || store_id IN (SELECT customer_key FROM keys)
GROUP BY 1"""

VISIT_QUALITY_REPORT_SQL = "WITH " + _VISITS + """
SELECT sheet, status, count(*) AS rows, count(*) FILTER (WHERE copy_no > 1) AS duplicate_rows,
       count(DISTINCT CASE WHEN customer_id <> '' THEN customer_id || '_' || store_id END) AS customers
FROM ingested GROUP BY sheet, status"""

_POINTS = _PORTFOLIO + r""",
snap AS (
  SELECT rep_id, customer_id, store_id, replace(name, '"', '''') AS name, city, replace(latitude, ',', '.') AS latitude,
         replace(longitude, ',', '.') AS longitude, sales_class, avg_mix, revenue_12m, rank
  FROM portfolio),
pts0 AS (
  SELECT *,
         CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
              THEN CAST(trim(latitude) AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
              THEN CAST(trim(longitude) AS DOUBLE) END AS lon
  FROM snap),
points AS (
  SELECT rep_id, customer_id || '_' || store_id AS customer_key, customer_id, store_id, name, city, lat, lon,
         CAST(floor((CAST(revenue_12m * 100 AS HUGEINT) + 600) / 1200.0) AS BIGINT) AS monthly_revenue,
         sales_class AS cls, CAST(avg_mix AS DOUBLE) AS mix,
         (lat BETWEEN -34 AND 6) AND (lon BETWEEN -74 AND -34) AS coordinate_in_range, rank, latitude, longitude
  FROM pts0 WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0),
st AS (
  SELECT trim(rep_id) AS rep_id, day, position, trim(customer_id) || '_' || trim(store_id) AS customer_key
  FROM route_stops),
enriched AS (
  SELECT st.rep_id, st.day,
         CAST(row_number() OVER (PARTITION BY st.rep_id, st.day ORDER BY st.position, st.customer_key) AS INTEGER)
           AS stop_order,
         p.customer_key, p.name, p.city, p.lat, p.lon, p.monthly_revenue, p.mix, p.cls
  FROM st JOIN points p ON p.rep_id = st.rep_id AND p.customer_key = st.customer_key),
directory AS (
  SELECT rep_id, rep_name, territory, count(*) AS customer_count FROM portfolio GROUP BY ALL),
homes AS (
  SELECT d.rep_id, d.territory, CASE WHEN tp.territory IS NOT NULL THEN tp.home_name END AS home_name,
         CASE WHEN tp.territory IS NOT NULL THEN tp.home_lat ELSE -20.5386 END AS home_lat,
         CASE WHEN tp.territory IS NOT NULL THEN tp.home_lon ELSE -47.4005 END AS home_lon,
         tp.territory IS NULL AS home_is_default,
         CASE WHEN tp.territory IS NOT NULL AND tp.home_name IS NOT NULL
              THEN tp.home_name || ' (' || d.territory || ')' ELSE d.territory END AS label
  FROM directory d
  LEFT JOIN (SELECT trim(territory) AS territory, home_name, home_lat, home_lon FROM territory_profiles
             WHERE home_lat IS NOT NULL AND home_lon IS NOT NULL) tp ON tp.territory = d.territory),
bdays AS (
  SELECT strftime(d, '%Y-%m') AS month, CAST(d AS DATE) AS day,
         ['Seg', 'Ter', 'Qua', 'Qui', 'Sex'][isodow(d)] || ' ' || CAST(day(d) AS VARCHAR) || '/' || strftime(d, '%m')
           AS day_label
  FROM (SELECT unnest(generate_series(DATE '2026-06-01', DATE '2026-08-31', INTERVAL 1 DAY)) AS d)
  WHERE isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT day FROM holidays)),
day_totals AS (
  SELECT rep_id, day, count(*) AS stops, CAST(sum(monthly_revenue) AS BIGINT) AS revenue FROM enriched GROUP BY ALL),
month_totals AS (
  SELECT rep_id, strftime(day, '%Y-%m') AS month, count(DISTINCT day) AS route_days, count(*) AS visits
  FROM enriched GROUP BY ALL),
calendar AS (
  SELECT r.rep_id, b.day, b.day_label, coalesce(t.stops, 0) AS stops, coalesce(t.stops, 0) > 0 AS has_route
  FROM (SELECT DISTINCT rep_id FROM directory) r CROSS JOIN bdays b
  LEFT JOIN day_totals t ON t.rep_id = r.rep_id AND t.day = b.day)"""

CUSTOMER_POINTS_SQL = "WITH " + _POINTS + """
SELECT rep_id, customer_key, name, city, lat, lon, monthly_revenue, cls, mix, coordinate_in_range FROM points"""

ENRICHED_ROUTE_STOPS_SQL = "WITH " + _POINTS + "\nSELECT * FROM enriched"

BUSINESS_DAYS_SQL = "WITH " + _POINTS + "\nSELECT * FROM bdays"

ROUTE_DAY_TOTALS_SQL = "WITH " + _POINTS + "\nSELECT * FROM day_totals"

ROUTE_MONTH_TOTALS_SQL = "WITH " + _POINTS + "\nSELECT * FROM month_totals"

ROUTE_CALENDAR_SQL = "WITH " + _POINTS + "\nSELECT * FROM calendar"

REP_HOME_ASSIGNMENT_SQL = "WITH " + _POINTS + "\nSELECT * FROM homes"

MONTHLY_ROUTE_PLAN_SQL = "WITH " + _POINTS + """
SELECT c.rep_id, h.label, c.day, c.day_label, c.stops, coalesce(t.revenue, 0) AS revenue,
       replace(format('{:,}', coalesce(t.revenue, 0)), ',', '.') AS revenue_text,
       coalesce(m.route_days, 0) AS route_days, coalesce(m.visits, 0) AS visits
FROM calendar c
LEFT JOIN day_totals t ON t.rep_id = c.rep_id AND t.day = c.day
LEFT JOIN month_totals m ON m.rep_id = c.rep_id AND m.month = strftime(c.day, '%Y-%m')
LEFT JOIN homes h ON h.rep_id = c.rep_id"""

ROUTE_LEGS_SQL = "WITH " + _POINTS + """
SELECT e.rep_id, e.day, e.stop_order AS leg,
       lag(e.customer_key) OVER w AS from_key,
       CASE WHEN e.stop_order = 1 THEN h.home_lat ELSE lag(e.lat) OVER w END AS from_lat,
       CASE WHEN e.stop_order = 1 THEN h.home_lon ELSE lag(e.lon) OVER w END AS from_lon,
       e.customer_key AS to_key, e.lat AS to_lat, e.lon AS to_lon
FROM enriched e LEFT JOIN homes h ON h.rep_id = e.rep_id
WINDOW w AS (PARTITION BY e.rep_id, e.day ORDER BY e.stop_order)"""

ROUTE_LEG_DISTANCES_SQL = """SELECT rep_id, day, count(*) AS legs, sum(km) AS km, max(km) AS longest_km FROM (
  SELECT *, 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(to_lat - from_lat) / 2), 2)
         + cos(radians(from_lat)) * cos(radians(to_lat)) * pow(sin(radians(to_lon - from_lon) / 2), 2)))) AS km
  FROM (""" + ROUTE_LEGS_SQL + """)) GROUP BY rep_id, day"""

REP_REGIONS_SQL = "WITH " + _POINTS + """,
lookup AS (SELECT trim(upper(strip_accents(coalesce(region_key, '')))) AS territory_key, min(region) AS region
           FROM territory_profiles GROUP BY 1)
SELECT d.rep_id, d.territory, trim(upper(strip_accents(coalesce(d.territory, '')))) AS territory_key, l.region
FROM directory d LEFT JOIN lookup l ON l.territory_key = trim(upper(strip_accents(coalesce(d.territory, ''))))"""

VISIBLE_TERRITORIES_SQL = REP_REGIONS_SQL.replace("\nSELECT d.rep_id", ",\nrr AS (SELECT d.rep_id", 1) + """)
SELECT v.viewer_id, v.role, rr.rep_id, rr.territory, rr.region
FROM viewer_scopes v JOIN rr
  ON (v.role = 'management')
  OR (v.role = 'regional' AND v.region = rr.region)
  OR (v.role = 'rep' AND trim(v.rep_id) = rr.rep_id)"""

TERRITORY_SUMMARY_SQL = VISIBLE_TERRITORIES_SQL.replace(
    "\nSELECT v.viewer_id, v.role, rr.rep_id", ",\nvis AS (SELECT v.viewer_id, v.role, rr.rep_id", 1) + """)
SELECT vis.viewer_id, vis.rep_id, vis.territory, d.rep_name, vis.region, coalesce(d.customer_count, 0) AS customer_count,
       CAST(row_number() OVER (PARTITION BY vis.viewer_id ORDER BY vis.rep_id) AS INTEGER) AS rank
FROM vis LEFT JOIN directory d ON d.rep_id = vis.rep_id"""

EXCLUDED_PORTFOLIO_ROWS_SQL = "WITH " + _PORTFOLIO + """,
cand AS (
  SELECT o.customer_id, o.store_id, o.rep_id,
         CASE WHEN c.customer_id IS NULL THEN 1
              WHEN r.rep_id IS NULL THEN 2
              WHEN coalesce(c.blocked, '1') = '1' THEN 3
              WHEN coalesce(c.latitude, '') IN ('', '0') OR coalesce(c.longitude, '') IN ('', '0') THEN 4
              WHEN EXISTS (SELECT 1 FROM xc WHERE xc.customer_id = o.customer_id AND xc.store_id = o.store_id) THEN 5
              WHEN coalesce(r.territory, '') = '' THEN 6
              WHEN r.territory IN (SELECT territory FROM xt) THEN 7 END AS code
  FROM owners o
  LEFT JOIN c ON c.customer_id = o.customer_id AND c.store_id = o.store_id
  LEFT JOIN r ON r.rep_id = o.rep_id)
SELECT customer_id, store_id, rep_id,
       ['no_customer', 'no_rep', 'blocked', 'no_coordinates', 'excluded_customer', 'no_territory',
        'excluded_territory'][min(code)] AS reason
FROM cand GROUP BY customer_id, store_id, rep_id HAVING bool_and(code IS NOT NULL)"""

PORTFOLIO_SNAPSHOT_SQL = "WITH " + _PORTFOLIO + """
SELECT rep_id, customer_id, store_id, replace(name, '"', '''') AS name, city, replace(latitude, ',', '.') AS latitude,
       replace(longitude, ',', '.') AS longitude, sales_class, customer_type, tax_id, monthly_revenue, avg_mix,
       revenue_12m, order_count, last_order, last_visit, visit_count, TIMESTAMP '2026-07-20 06:00:00' AS generated_at
FROM portfolio"""

REP_SELECTION_SQL = "WITH " + _PORTFOLIO + """
SELECT rep_id, territory, customer_id, store_id, monthly_revenue, rank
FROM portfolio WHERE rep_id = (SELECT min(rep_id) FROM portfolio)"""

_MONTH_ENDS = """
month_ends AS (
  SELECT strftime(m, '%Y-%m') AS month, CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS e
  FROM (SELECT unnest(generate_series(DATE '2025-07-01', DATE '2026-07-01', INTERVAL 1 MONTH)) AS m)),
all_totals AS (
  SELECT customer_id, store_id, order_id, rep_id, max(order_date) AS order_date
  FROM all_items GROUP BY customer_id, store_id, order_id, rep_id)"""

MONTHLY_OWNER_HISTORY_SQL = "WITH " + _ITEMS + "," + _MONTH_ENDS + """,
ranked AS (
  SELECT me.month, t.customer_id, t.store_id, t.rep_id, t.order_id, t.order_date,
         row_number() OVER (PARTITION BY me.month, t.customer_id, t.store_id
                            ORDER BY t.order_date DESC, t.order_id DESC, t.rep_id DESC) AS rn
  FROM month_ends me JOIN all_totals t ON t.order_date BETWEEN me.e - INTERVAL 120 DAY AND me.e),
own AS (SELECT * FROM ranked WHERE rn = 1)
SELECT o.month, o.customer_id, o.store_id, o.rep_id, o.order_id, o.order_date,
       CASE WHEN p.rep_id IS NULL THEN NULL ELSE p.rep_id <> o.rep_id END AS changed
FROM own o
LEFT JOIN own p ON p.customer_id = o.customer_id AND p.store_id = o.store_id
  AND p.month = strftime(CAST(o.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') AND p.month >= '2025-08'
WHERE o.month >= '2025-08'"""

NEW_AND_LAPSED_CUSTOMERS_SQL = "WITH " + _ITEMS + "," + _MONTH_ENDS + """,
act AS (
  SELECT DISTINCT me.month, i.customer_id, i.store_id
  FROM month_ends me JOIN all_items i ON i.order_date BETWEEN me.e - INTERVAL 120 DAY AND me.e),
prev AS (
  SELECT strftime(CAST(month || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') AS month, customer_id, store_id FROM act)
SELECT month, customer_id, store_id, 'new' AS status FROM (
  SELECT * FROM act WHERE month >= '2025-08' EXCEPT SELECT * FROM prev)
UNION ALL
SELECT month, customer_id, store_id, 'lapsed' AS status FROM (
  SELECT * FROM prev WHERE month <= '2026-07' EXCEPT SELECT * FROM act)"""

COORDINATE_QUALITY_SQL = r"""
WITH c AS (
  SELECT recno, trim(customer_id) AS customer_id, trim(store_id) AS store_id, latitude AS raw_lat, longitude AS raw_lon,
         trim(latitude) AS lt, trim(longitude) AS ln,
         replace(trim(latitude), ',', '.') AS lt2, replace(trim(longitude), ',', '.') AS ln2
  FROM customer_master WHERE trim(deleted) = '' AND trim(branch) = ''),
p AS (
  SELECT *, CASE WHEN regexp_full_match(lt2, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(lt2 AS DOUBLE) END AS lat,
            CASE WHEN regexp_full_match(ln2, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(ln2 AS DOUBLE) END AS lon
  FROM c)
SELECT recno, customer_id, store_id, lat, lon,
       CASE WHEN coalesce(lt, '') = '' OR coalesce(ln, '') = '' THEN 'blank'
            WHEN lt = '0' OR ln = '0' THEN 'zero'
            WHEN lat IS NULL OR lon IS NULL THEN 'unparsed'
            WHEN lat = 0 OR lon = 0 THEN 'zero_value'
            WHEN NOT (lat BETWEEN -34 AND 6 AND lon BETWEEN -74 AND -34) THEN 'out_of_range'
            WHEN contains(raw_lat, ',') OR contains(raw_lon, ',') THEN 'comma'
            ELSE 'ok' END AS status
FROM p"""

UNMAPPABLE_CUSTOMERS_SQL = "WITH " + _POINTS + """
SELECT rep_id, customer_id, store_id, latitude, longitude,
       CASE WHEN lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon) THEN 'unparsed'
            WHEN lat = 0 OR lon = 0 THEN 'zero'
            ELSE 'out_of_range' END AS reason
FROM pts0
WHERE lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon) OR lat = 0 OR lon = 0
   OR NOT (lat BETWEEN -34 AND 6 AND lon BETWEEN -74 AND -34)"""

_VISIT_STATS = "WITH " + _POINTS + "," + _VISITS + """,
vis AS (
  SELECT DISTINCT customer_id || '_' || store_id AS customer_key, check_in, CAST(check_in AS DATE) AS visit_day
  FROM ingested
  WHERE status NOT IN ('not_visit', 'no_customer') AND check_in IS NOT NULL
    AND CAST(check_in AS DATE) <= DATE '2026-07-20'),
stats AS (
  SELECT p.customer_id, p.store_id, p.rep_id, p.monthly_revenue, max(v.visit_day) AS last_visit,
         count(DISTINCT v.check_in) FILTER (WHERE v.visit_day >= DATE '2026-07-20' - INTERVAL {days} DAY) AS visit_count
  FROM portfolio p LEFT JOIN vis v ON v.customer_key = p.customer_id || '_' || p.store_id
  GROUP BY p.customer_id, p.store_id, p.rep_id, p.monthly_revenue)"""

PORTFOLIO_VISIT_STATS_SQL = _VISIT_STATS.replace("{days}", "120") + """
SELECT customer_id, store_id, rep_id, last_visit, visit_count FROM stats"""

UNVISITED_ACTIVE_CUSTOMERS_SQL = _VISIT_STATS.replace("{days}", "120") + """
SELECT rep_id, customer_id, store_id, last_visit,
       CAST(date_diff('day', last_visit, DATE '2026-07-20') AS INTEGER) AS days_since, monthly_revenue,
       CAST(row_number() OVER (PARTITION BY rep_id ORDER BY monthly_revenue DESC, customer_id, store_id) AS INTEGER)
         AS rank
FROM stats WHERE last_visit IS NULL OR last_visit < DATE '2026-07-20' - INTERVAL 60 DAY"""

_SERVICE = "WITH " + _POINTS + "," + _VISITS + """,
service AS (
  SELECT customer_id || '_' || store_id AS customer_key, CAST(round_even(avg(minutes), 0) AS INTEGER) AS minutes
  FROM ingested
  WHERE status = 'ok' AND customer_id || '_' || store_id IN (SELECT customer_id || '_' || store_id FROM portfolio)
  GROUP BY 1)"""

SERVICE_TIME_BY_REP_SQL = _SERVICE + """
SELECT p.rep_id, count(*) AS customers, count(s.minutes) AS timed, count(s.minutes) / count(*) AS coverage,
       avg(CAST(s.minutes AS DOUBLE)) AS mean_minutes, CAST(sum(s.minutes) AS BIGINT) AS total_minutes
FROM portfolio p LEFT JOIN service s ON s.customer_key = p.customer_id || '_' || p.store_id
GROUP BY p.rep_id"""

ROUTE_DAY_WORKLOAD_SQL = _SERVICE + """
SELECT e.rep_id, e.day, count(*) AS stops, count(s.minutes) AS timed_stops,
       CAST(coalesce(sum(s.minutes), 0) AS BIGINT) AS service_minutes
FROM enriched e LEFT JOIN service s ON s.customer_key = e.customer_key
GROUP BY e.rep_id, e.day"""

ROUTE_PLAN_ADHERENCE_SQL = "WITH " + _POINTS + "," + _VISITS + """,
per_day AS (
  SELECT customer_id || '_' || store_id AS customer_key, CAST(check_in AS DATE) AS day, count(*) AS visits,
         sum(minutes) AS minutes
  FROM ingested WHERE status = 'ok' GROUP BY 1, 2)
SELECT e.rep_id, e.day, e.stop_order, e.customer_key, coalesce(v.visits, 0) > 0 AS visited,
       coalesce(v.visits, 0) AS visits, v.minutes
FROM enriched e LEFT JOIN per_day v ON v.customer_key = e.customer_key AND v.day = e.day"""

ROUTE_COVERAGE_SQL = "WITH " + _POINTS + """,
per_key AS (
  SELECT rep_id, strftime(day, '%Y-%m') AS month, customer_key, count(DISTINCT day) AS days
  FROM enriched GROUP BY ALL),
sizes AS (SELECT rep_id, count(*) AS portfolio FROM portfolio GROUP BY rep_id)
SELECT k.rep_id, k.month, coalesce(s.portfolio, 0) AS portfolio, count(*) AS planned,
       count(*) FILTER (WHERE k.days > 1) AS repeated, count(*) / coalesce(s.portfolio, 0) AS share
FROM per_key k LEFT JOIN sizes s ON s.rep_id = k.rep_id
GROUP BY k.rep_id, k.month, s.portfolio"""

DRAFT_MONTH_PLAN_SQL = "WITH " + _POINTS + """,
aug AS (
  SELECT CAST(d AS DATE) AS day, row_number() OVER (ORDER BY d) AS day_no
  FROM (SELECT unnest(generate_series(DATE '2026-08-01', DATE '2026-08-31', INTERVAL 1 DAY)) AS d)
  WHERE isodow(d) <= 5 AND CAST(d AS DATE) NOT IN (SELECT day FROM holidays)),
n AS (SELECT count(*) AS d FROM aug),
numbered AS (
  SELECT rep_id, customer_id, store_id,
         row_number() OVER (PARTITION BY rep_id ORDER BY rank, customer_id, store_id) AS r
  FROM points)
SELECT p.rep_id, a.day, CAST(ceil(p.r / n.d) AS INTEGER) AS position, p.customer_id, p.store_id
FROM numbered p CROSS JOIN n JOIN aug a ON a.day_no = ((p.r - 1) % n.d) + 1"""

TERRITORY_KEY_COLLISIONS_SQL = """
WITH names AS (
  SELECT DISTINCT name FROM (
    SELECT trim(territory) AS name FROM rep_master WHERE trim(deleted) = '' AND trim(branch) = ''
    UNION ALL SELECT trim(territory) FROM territory_profiles
    UNION ALL SELECT trim(region_key) FROM territory_profiles) WHERE name IS NOT NULL),
keyed AS (SELECT name, trim(upper(strip_accents(name))) AS territory_key FROM names),
groups AS (SELECT territory_key, list_sort(list(name)) AS names FROM keyed GROUP BY 1 HAVING count(*) >= 2),
regions AS (
  SELECT trim(upper(strip_accents(coalesce(region_key, '')))) AS territory_key, list_sort(list(DISTINCT region)) AS regions
  FROM territory_profiles WHERE region IS NOT NULL GROUP BY 1)
SELECT g.territory_key, g.names, coalesce(r.regions, []) AS regions
FROM groups g LEFT JOIN regions r USING (territory_key)"""

ERP_EXTRACT_INGEST_SQL = r"""
WITH hk AS (SELECT DISTINCT trim(branch) AS branch, trim(order_id) AS order_id FROM order_headers),
cm AS (SELECT trim(customer_id) AS a, trim(store_id) AS b, count(*) AS n FROM customer_master
       WHERE trim(deleted) = '' AND trim(branch) = '' GROUP BY 1, 2),
rm AS (SELECT trim(rep_id) AS a, count(*) AS n FROM rep_master WHERE trim(deleted) = '' AND trim(branch) = '' GROUP BY 1),
pm AS (SELECT trim(product_id) AS a, count(*) AS n FROM product_master
       WHERE trim(deleted) = '' AND trim(branch) = '' GROUP BY 1)
SELECT 'order_headers' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE trim(deleted) = '' AND trim(branch) = '01') AS rows_live,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(order_date), '[0-9]{8}')
                                           AND try_strptime(trim(order_date), '%Y%m%d') IS NOT NULL, false))
         AS rows_invalid
FROM order_headers
UNION ALL
SELECT 'order_lines', count(*), count(*) FILTER (WHERE trim(l.deleted) = '' AND trim(l.branch) = '01'),
       count(*) FILTER (WHERE hk.order_id IS NULL)
FROM order_lines l LEFT JOIN hk ON hk.branch = trim(l.branch) AND hk.order_id = trim(l.order_id)
UNION ALL
SELECT 'customer_master', count(*), count(*) FILTER (WHERE trim(deleted) = '' AND trim(branch) = ''),
       count(*) FILTER (WHERE trim(deleted) = '' AND trim(branch) = '' AND cm.n > 1)
FROM customer_master LEFT JOIN cm ON cm.a = trim(customer_id) AND cm.b = trim(store_id)
UNION ALL
SELECT 'rep_master', count(*), count(*) FILTER (WHERE trim(deleted) = '' AND trim(branch) = ''),
       count(*) FILTER (WHERE trim(deleted) = '' AND trim(branch) = '' AND rm.n > 1)
FROM rep_master LEFT JOIN rm ON rm.a = trim(rep_id)
UNION ALL
SELECT 'product_master', count(*), count(*) FILTER (WHERE trim(deleted) = '' AND trim(branch) = ''),
       count(*) FILTER (WHERE trim(deleted) = '' AND trim(branch) = '' AND pm.n > 1)
FROM product_master LEFT JOIN pm ON pm.a = trim(product_id)"""

REP_MONTH_SALES_SQL = "WITH " + _ITEMS + """
SELECT rep_id, strftime(order_date, '%Y-%m') AS month, CAST(sum(amount) AS DECIMAL(28,2)) AS revenue,
       count(DISTINCT order_id) AS orders, count(DISTINCT (customer_id, store_id)) AS customers,
       count(DISTINCT product_id) AS products
FROM all_items GROUP BY rep_id, month"""

ORDER_HISTORY_STORE_SQL = "WITH " + _ITEMS + """
SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM all_items GROUP BY month"""

NESTED_PRODUCT_MIX_SQL = "WITH " + _MIX_PORTFOLIO + """
SELECT m.customer_id || '_' || m.store_id AS customer_key,
       list({'p': m.product_id, 'd': replace(m.description, '"', ''''), 'v': m.monthly_value,
             'q': m.monthly_quantity} ORDER BY m.rank) AS products
FROM mix m WHERE (m.customer_id, m.store_id) IN (SELECT customer_id, store_id FROM portfolio)
GROUP BY m.customer_id, m.store_id"""

ROUTE_EXPORT_SQL = "WITH " + _POINTS + """,
per_day AS (
  SELECT rep_id, strftime(day, '%Y-%m') AS month, strftime(day, '%Y-%m-%d') AS day_key, count(*) AS n,
         list({'ordem': stop_order, 'id': customer_key, 'nome': name, 'cidade': city, 'lat': lat, 'lon': lon,
               'fatMediaMes': monthly_revenue, 'mix': mix, 'cls': cls} ORDER BY stop_order) AS stops
  FROM enriched GROUP BY ALL)
SELECT d.rep_id, d.month,
       {'setor': h.label, 'mes': d.month, 'exportadoEm': '2026-07-20T18:30:00.000', 'totalDias': count(*),
        'totalVisitas': sum(d.n), 'home': {'lat': h.home_lat, 'lon': h.home_lon}} AS meta,
       map_from_entries(list((d.day_key, d.stops))) AS rotas
FROM per_day d LEFT JOIN homes h ON h.rep_id = d.rep_id
GROUP BY d.rep_id, d.month, h.label, h.home_lat, h.home_lon"""

PORTFOLIO_CHANGES_BETWEEN_DATES_SQL = """
WITH before AS (SELECT customer_id, store_id, min(rep_id) AS rep_before FROM (
       """ + ("WITH " + _PORTFOLIO + "\nSELECT * FROM portfolio").replace(AS_OF, "DATE '2026-06-20'") + """
     ) GROUP BY 1, 2),
     after AS (SELECT customer_id, store_id, min(rep_id) AS rep_after FROM (
       """ + "WITH " + _PORTFOLIO + "\nSELECT * FROM portfolio" + """
     ) GROUP BY 1, 2)
SELECT coalesce(a.customer_id, b.customer_id) AS customer_id, coalesce(a.store_id, b.store_id) AS store_id,
       CASE WHEN b.rep_before IS NULL THEN 'added' WHEN a.rep_after IS NULL THEN 'removed'
            ELSE 'owner_changed' END AS change,
       b.rep_before, a.rep_after
FROM before b FULL OUTER JOIN after a ON a.customer_id = b.customer_id AND a.store_id = b.store_id
WHERE b.rep_before IS NULL OR a.rep_after IS NULL OR a.rep_after <> b.rep_before"""

UNINVOICED_ORDERS_SQL = f"""
WITH j AS (
  SELECT trim(h.customer_id) AS customer_id, trim(h.store_id) AS store_id, trim(h.order_id) AS order_id, trim(h.rep_id) AS rep_id,
         CAST(try_strptime(trim(h.order_date), '%Y%m%d') AS DATE) AS day, l.amount, coalesce(trim(l.invoice_id), '') = '' AS is_open
  FROM order_headers h JOIN order_lines l ON trim(h.branch) = trim(l.branch) AND trim(h.order_id) = trim(l.order_id)
  WHERE trim(h.deleted) = '' AND trim(l.deleted) = '' AND trim(h.branch) = '01' AND regexp_full_match(trim(h.order_date), '[0-9]{{8}}'))
SELECT customer_id, store_id, order_id, rep_id, max(day) AS order_date, count(*) FILTER (is_open) AS open_lines,
       CAST(coalesce(sum(amount) FILTER (is_open), 0) AS DECIMAL(28,2)) AS open_value, count(*) FILTER (NOT is_open) AS invoiced_lines,
       {AS_OF} - max(day) AS age_days
FROM j WHERE day <= {AS_OF} GROUP BY customer_id, store_id, order_id, rep_id HAVING open_lines > 0"""

SUGGESTED_ORDERS_SQL = "WITH " + _PORTFOLIO + f""",
bought AS (
  SELECT customer_id, store_id, product_id, count(DISTINCT order_date) AS purchase_days, max(order_date) AS last_purchase,
         max(order_date) - min(order_date) AS span, CAST(coalesce(sum(quantity), 0) * 100 AS HUGEINT) AS hundredths
  FROM items WHERE coalesce(amount, 0) >= 0 GROUP BY ALL HAVING purchase_days >= 3),
due AS (
  SELECT *, last_purchase + CAST((2 * span + purchase_days - 1) // (2 * (purchase_days - 1)) AS INTEGER) AS due_date
  FROM bought WHERE product_id IN (SELECT trim(product_id) FROM product_master WHERE trim(deleted) = '' AND trim(branch) = ''))
SELECT o.rep_id, customer_id, store_id, product_id, purchase_days, last_purchase, span / (purchase_days - 1) AS interval_days, due_date,
       CAST(CAST(sign(hundredths) * ((2 * abs(hundredths) + purchase_days) // (2 * purchase_days)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))
         AS usual_quantity,
       row_number() OVER (PARTITION BY customer_id, store_id ORDER BY due_date, product_id) AS rank
FROM due JOIN (SELECT DISTINCT customer_id, store_id, rep_id FROM portfolio) o USING (customer_id, store_id)
WHERE due_date <= {AS_OF} + 7"""

_MADE_VISITS = """
made AS (
  SELECT visit_id, trim(rep_id) AS rep_id, trim(customer_id) AS customer_id, trim(store_id) AS store_id, started_at, finished_at
  FROM field_visits WHERE upper(trim(status)) IN ('F', 'R'))"""

VISIT_RESULTS_BY_REP_SQL = "WITH " + _ITEMS + "," + _MADE_VISITS + """,
v AS (
  SELECT *, date_diff('microsecond', started_at, finished_at) AS lasted,
         (SELECT sum(amount) FROM visit_sales s WHERE s.visit_id = made.visit_id) AS spot,
         EXISTS (SELECT 1 FROM all_items i WHERE i.customer_id = made.customer_id AND i.store_id = made.store_id
                 AND i.order_date BETWEEN CAST(started_at AS DATE) AND CAST(started_at AS DATE) + 7) AS followed
  FROM made)
SELECT rep_id, strftime(started_at, '%Y-%m') AS month, count(*) AS visits, count(DISTINCT (customer_id, store_id)) AS customers,
       coalesce(sum(lasted) FILTER (lasted BETWEEN 300000000 AND 10800000000), 0) / 60000000 AS minutes,
       CAST(coalesce(sum(spot), 0) AS DECIMAL(28,2)) AS spot_value, count(*) FILTER (followed) AS followed
FROM v GROUP BY ALL"""

CONFLICTING_VISITS_SQL = "WITH " + _MADE_VISITS + ", quality AS (" + COORDINATE_QUALITY_SQL + """),
places AS (
  SELECT customer_id, store_id, arg_min(lat, recno) AS lat, arg_min(lon, recno) AS lon
  FROM quality WHERE status IN ('ok', 'comma') GROUP BY ALL),
located AS (
  SELECT made.*, radians(lat) AS lat, radians(lon) AS lon FROM made LEFT JOIN places USING (customer_id, store_id) WHERE finished_at >= started_at),
pairs AS (
  SELECT *, lag(visit_id) OVER w AS previous_visit_id, lag(customer_id || store_id) OVER w AS previous_customer,
         date_diff('microsecond', lag(finished_at) OVER w, started_at) / 60000000 AS gap_minutes, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
  FROM located WINDOW w AS (PARTITION BY rep_id ORDER BY started_at, visit_id)),
far AS (
  SELECT *, CASE WHEN previous_customer = customer_id || store_id THEN 0 ELSE 2 * 6371.0 * asin(least(1.0, sqrt(
           sin((lat - lat0) / 2) ** 2 + cos(lat) * cos(lat0) * sin((lon - lon0) / 2) ** 2))) END AS km
  FROM pairs)
SELECT visit_id, previous_visit_id, rep_id, CASE WHEN gap_minutes < 0 THEN 'overlap' ELSE 'too_far' END AS reason, gap_minutes, km
FROM far WHERE gap_minutes < 0 OR km > 120 * gap_minutes / 60"""

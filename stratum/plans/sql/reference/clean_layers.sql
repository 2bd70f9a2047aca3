-- The clean (silver) and modelled (gold) layers computed straight from the
-- landed raw_* tables, in DuckDB's SQL dialect. Used to check the Spark jobs:
-- each check query is this CTE chain followed by its own SELECT.
slv_category AS (
    SELECT code AS category_code, name AS category_name, f AS _source_file FROM (
        SELECT *, row_number() OVER (PARTITION BY code ORDER BY name IS NULL, n DESC, name) AS rn FROM (
            SELECT nullif(upper(trim(category_code, ' ')), '') AS code, trim(category_name, ' ') AS name,
                   count(*) AS n, min(src_file) AS f
            FROM raw_category WHERE nullif(upper(trim(category_code, ' ')), '') IS NOT NULL
            GROUP BY 1, 2))
    WHERE rn = 1
),
cat_alias AS (
    SELECT alias, code FROM (
        SELECT alias, code, row_number() OVER (PARTITION BY alias ORDER BY prio, code) AS rn FROM (
            SELECT category_code AS alias, category_code AS code, 0 AS prio FROM slv_category
            UNION ALL
            SELECT upper(split_part(trim(category_name, ' '), ' ', 1)), category_code, 1
            FROM slv_category WHERE category_name IS NOT NULL))
    WHERE rn = 1
),
brand_rows AS (
    SELECT nullif(upper(regexp_replace(b.brand_code, '[^A-Za-z0-9]', '', 'g')), '') AS brand_code,
           trim(b.brand_name, ' ') AS brand_name,
           coalesce(a.code, upper(trim(b.category_code, ' '))) AS category_code,
           b.src_file
    FROM raw_brands b LEFT JOIN cat_alias a ON upper(trim(b.category_code, ' ')) = a.alias
),
slv_brands AS (
    SELECT brand_code, brand_name, category_code, src_file AS _source_file FROM (
        SELECT *, row_number() OVER (
            PARTITION BY brand_code
            ORDER BY (brand_name IS NULL)::INT + (category_code IS NULL)::INT, src_file DESC,
                     brand_name NULLS LAST, category_code NULLS LAST) AS rn
        FROM brand_rows WHERE brand_code IS NOT NULL)
    WHERE rn = 1
),
prod_cur AS (
    SELECT * FROM (
        SELECT *, upper(trim(product_id, ' ')) AS pid, row_number() OVER (
            PARTITION BY upper(trim(product_id, ' '))
            ORDER BY src_file DESC,
                     (sku IS NULL)::INT + (category_code IS NULL)::INT + (brand_code IS NULL)::INT
                     + (color IS NULL)::INT + (size IS NULL)::INT + (material IS NULL)::INT
                     + (weight_grams IS NULL)::INT + (length_cm IS NULL)::INT + (width_cm IS NULL)::INT
                     + (height_cm IS NULL)::INT + (rating_count IS NULL)::INT,
                     rating_count DESC NULLS LAST, sku DESC NULLS LAST, category_code DESC NULLS LAST,
                     brand_code DESC NULLS LAST, color DESC NULLS LAST, size DESC NULLS LAST,
                     material DESC NULLS LAST, weight_grams DESC NULLS LAST, length_cm DESC NULLS LAST,
                     width_cm DESC NULLS LAST, height_cm DESC NULLS LAST) AS rn
        FROM raw_products)
    WHERE rn = 1
),
slv_products AS (
    SELECT p.pid AS product_id, trim(p.sku, ' ') AS sku,
           coalesce(a.code, upper(trim(p.category_code, ' '))) AS category_code,
           nullif(upper(regexp_replace(p.brand_code, '[^A-Za-z0-9]', '', 'g')), '') AS brand_code,
           lower(trim(p.color, ' ')) AS color, trim(p.size, ' ') AS size, trim(p.material, ' ') AS material,
           CASE WHEN regexp_full_match(lower(trim(p.weight_grams, ' ')), '([0-9]+([.][0-9]+)?) *(g|kg)?')
                THEN TRY_CAST(regexp_extract(lower(trim(p.weight_grams, ' ')), '^([0-9]+([.][0-9]+)?)', 1) AS DOUBLE)
                     * CASE WHEN lower(trim(p.weight_grams, ' ')) LIKE '%kg' THEN 1000 ELSE 1 END END AS weight_g,
           CASE WHEN regexp_full_match(replace(trim(p.length_cm, ' '), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN TRY_CAST(replace(trim(p.length_cm, ' '), ',', '.') AS DOUBLE) END AS length_cm,
           CASE WHEN regexp_full_match(trim(p.width_cm, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN TRY_CAST(trim(p.width_cm, ' ') AS DOUBLE) END AS width_cm,
           CASE WHEN regexp_full_match(trim(p.height_cm, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN TRY_CAST(trim(p.height_cm, ' ') AS DOUBLE) END AS height_cm,
           CASE WHEN regexp_full_match(trim(p.rating_count, ' '), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(p.rating_count, ' ') AS INTEGER) END AS rating_count,
           p.src_file AS _source_file
    FROM prod_cur p LEFT JOIN cat_alias a ON upper(trim(p.category_code, ' ')) = a.alias
),
dim_product AS (
    SELECT p.product_id, p.sku, p.brand_code, b.brand_name,
           coalesce(p.category_code, b.category_code) AS category_code, c.category_name,
           p.color, p.size, p.material, p.weight_g, p.length_cm, p.width_cm, p.height_cm, p.rating_count
    FROM slv_products p
    LEFT JOIN slv_brands b ON p.brand_code = b.brand_code
    LEFT JOIN slv_category c ON coalesce(p.category_code, b.category_code) = c.category_code
),
line_cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, item_seq ORDER BY landed_at DESC, src_file DESC) AS rn
        FROM raw_order_items)
    WHERE rn = 1
),
line_parsed AS (
    SELECT order_id, item_seq,
           CASE WHEN regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(dt, '%Y-%m-%d')::DATE END AS order_date,
           CASE WHEN regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(replace(order_ts, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS order_ts,
           nullif(upper(trim(customer_id, ' ')), '') AS customer_id,
           nullif(upper(trim(product_id, ' ')), '') AS product_id,
           CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?[0-9]+([.]0)?')
                THEN TRY_CAST(regexp_replace(trim(quantity, ' '), '[.]0$', '') AS INTEGER) END AS quantity,
           nullif(upper(trim(unit_price_currency, ' ')), '') AS currency,
           CASE WHEN regexp_full_match(replace(regexp_replace(trim(unit_price, ' '), '^[$]', ''), ',', '.'),
                                       '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN TRY_CAST(replace(regexp_replace(trim(unit_price, ' '), '^[$]', ''), ',', '.') AS DECIMAL(18,2))
                END AS unit_price,
           CASE WHEN discount_pct IS NULL THEN 0::DECIMAL(5,2)
                WHEN regexp_full_match(regexp_replace(trim(discount_pct, ' '), '%$', ''),
                                       '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN TRY_CAST(regexp_replace(trim(discount_pct, ' '), '%$', '') AS DECIMAL(5,2)) END AS discount_pct,
           CASE WHEN regexp_full_match(trim(tax_amount, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN TRY_CAST(trim(tax_amount, ' ') AS DECIMAL(18,2)) END AS tax_amount,
           lower(trim(channel, ' ')) AS channel, coupon_code, src_file AS _source_file, landed_at,
           quantity AS raw_quantity, unit_price AS raw_unit_price
    FROM line_cur
),
line_checked AS (
    SELECT *, CASE WHEN order_date IS NULL THEN 'bad_order_date'
                   WHEN customer_id IS NULL THEN 'missing_customer'
                   WHEN product_id IS NULL THEN 'missing_product'
                   WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity'
                   WHEN unit_price IS NULL OR unit_price < 0 THEN 'bad_unit_price'
                   WHEN currency IS NULL THEN 'missing_currency' END AS reason
    FROM line_parsed
),
slv_lines AS (
    SELECT order_id, item_seq, order_date, order_ts, customer_id, product_id, quantity, currency,
           unit_price, discount_pct, tax_amount, channel, coupon_code, _source_file
    FROM line_checked WHERE reason IS NULL
),
fact AS (
    SELECT l.order_id, l.item_seq,
           (year(l.order_date) * 10000 + month(l.order_date) * 100 + day(l.order_date))::INTEGER AS date_key,
           l.order_date, l.order_ts, l.customer_id, l.product_id, p.category_code, l.currency, l.channel,
           l.coupon_code, l.quantity, l.unit_price, l.discount_pct,
           (l.quantity * l.unit_price)::DECIMAL(18,2) AS gross_amount,
           round((l.quantity * l.unit_price)::DECIMAL(18,2) * l.discount_pct * 0.01::DECIMAL(3,2), 2)::DECIMAL(18,2)
               AS discount_amount,
           coalesce(l.tax_amount, 0)::DECIMAL(18,2) AS tax_amount
    FROM slv_lines l LEFT JOIN dim_product p ON l.product_id = p.product_id
),
fact_order_items AS (
    SELECT *, (gross_amount - discount_amount + tax_amount)::DECIMAL(18,2) AS total_amount FROM fact
),
cust_rows AS (
    SELECT nullif(upper(trim(customer_id, ' ')), '') AS cid, * FROM raw_customers
),
slv_customers AS (
    SELECT cid AS customer_id, trim(phone, ' ') AS phone, upper(trim(country_code, ' ')) AS country_code,
           trim(country, ' ') AS country, trim(state, ' ') AS state, src_file AS _source_file FROM (
        SELECT *, row_number() OVER (
            PARTITION BY cid
            ORDER BY src_file DESC,
                     (phone IS NULL)::INT + (country_code IS NULL)::INT + (country IS NULL)::INT + (state IS NULL)::INT,
                     phone DESC NULLS LAST, country_code DESC NULLS LAST, country DESC NULLS LAST,
                     state DESC NULLS LAST) AS rn
        FROM cust_rows WHERE cid IS NOT NULL)
    WHERE rn = 1
),
dim_customer AS (
    SELECT customer_id, phone,
           CASE WHEN country_code IS NULL OR trim(country_code, ' ') = '' THEN 'Unknown' ELSE country_code END AS country_code,
           CASE WHEN country IS NULL OR trim(country, ' ') = '' THEN 'Unknown' ELSE country END AS country,
           CASE WHEN state IS NULL OR trim(state, ' ') = '' THEN 'Unknown' ELSE state END AS state
    FROM slv_customers
),
slv_date AS (
    SELECT d AS date, year(d)::INTEGER AS year, month(d)::INTEGER AS month, quarter(d)::INTEGER AS quarter,
           weekofyear(d)::INTEGER AS week_of_year, dayname(d) AS day_name, f AS _source_file FROM (
        SELECT try_strptime(date, '%d-%m-%Y')::DATE AS d, min(src_file) AS f FROM raw_dates
        WHERE regexp_full_match(date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND try_strptime(date, '%d-%m-%Y') IS NOT NULL
        GROUP BY 1)
),
dim_date AS (
    SELECT (year * 10000 + month * 100 + day(date))::INTEGER AS date_key, date, year, month, quarter, week_of_year,
           isoyear(date)::INTEGER AS iso_year, day_name, isodow(date) >= 6 AS is_weekend
    FROM slv_date
)

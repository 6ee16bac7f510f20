"""DuckDB SQL fragments shared by the SQL statements of several reports.

Each fragment is a CTE body or an expression over a placeholder column ``TITLE``.
The tie-breaks match the Spark operators so both sides pick the same row.
"""

# Title case with any non-alphanumeric character as a word break.
DISPLAY_LABEL = (
    r"array_to_string(list_transform(regexp_extract_all(TITLE, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), "
    r"lambda r: CASE WHEN regexp_matches(r, '^[\p{L}\p{N}]') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '')"
)

# Supplier match key: spaces trimmed, first 18 characters, lower-cased.
SUPPLIER_KEY = "lower(left(trim(TITLE, ' '), 18))"

# Listing match key: first word and the space after it dropped, then as the supplier key.
LISTING_KEY = (
    "lower(left(trim(CASE WHEN strpos(TITLE, ' ') > 0 THEN substr(TITLE, strpos(TITLE, ' ') + 1) ELSE '' END, ' '), 18))"
)

# Normalised title: lower-case, runs outside a-z0-9 to one space, trimmed; NULL gives ''.
NORM_TITLE = "trim(regexp_replace(lower(coalesce(TITLE, '')), '[^a-z0-9]+', ' ', 'g'), ' ')"


def on(fragment: str, column: str) -> str:
    """Put a column name into a fragment."""
    return fragment.replace("TITLE", column)


# Latest row per product; ties go by the stored columns after the run id. DuckDB sorts nulls last.
LATEST_PRODUCTS = """
SELECT * FROM (
  SELECT *, row_number() OVER (
    PARTITION BY source_product_key
    ORDER BY scraped_at DESC, source_system, category, product_url, title, short_description, price_now_raw, price_now_num, price_was_raw,
             price_was_num, currency, main_image_url, ean, model, stock_status) AS rn
  FROM supplier_products) WHERE rn = 1
"""

CURRENT_CATALOG = (
    """
SELECT source_product_key, scraped_at, category, product_url, 'Voltra' AS brand,
       """
    + on(DISPLAY_LABEL, "title")
    + """ AS display_title,
       """
    + on(SUPPLIER_KEY, "title")
    + """ AS match_key, price_now_num, stock_status, title
FROM ("""
    + LATEST_PRODUCTS
    + """) WHERE title IS NOT NULL
"""
)

BRAND_LISTINGS = (
    """
SELECT listing_id, sku_id, title AS listing_title,
       """
    + on(LISTING_KEY, "title")
    + """ AS listing_shortened_title,
       'https://www.markethub.example/listing/' || coalesce(listing_id, '') AS listing_url,
       selling_price, status, store_name, record_loaded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY sku_id
    ORDER BY record_loaded_at DESC, imported_at, store_name, marketplace, listing_id, vendor_product_id, title,
             listing_url, selling_price, fbk_inventory, non_fbk_inventory, status) AS rn
  FROM listings WHERE contains(lower(title), 'voltra')) WHERE rn = 1
"""
)

LATEST_LISTINGS = """
SELECT * FROM (
  SELECT *, row_number() OVER (
    PARTITION BY store_name, sku_id
    ORDER BY imported_at DESC, marketplace, listing_id, vendor_product_id, title, listing_url, selling_price,
             fbk_inventory, non_fbk_inventory, status) AS rn
  FROM listings WHERE coalesce(sku_id, '') <> '') WHERE rn = 1
"""

CURRENT_LISTINGS = (
    "SELECT store_name, sku_id, listing_id, vendor_product_id, title, listing_url, selling_price, status, imported_at FROM ("
    + LATEST_LISTINGS
    + ")"
)

# Current product per key (no title filter), for identity resolution.
RESOLVED_IDENTITY = (
    "WITH cl AS ("
    + CURRENT_LISTINGS
    + """),
lm AS (SELECT DISTINCT internal_sku_id, store_name AS map_store, marketplace_sku_key FROM sku_listing_map),
sm AS (SELECT DISTINCT internal_sku_id AS src_internal, source_product_key FROM sku_source_map),
p AS ("""
    + LATEST_PRODUCTS
    + """)
SELECT cl.store_name, cl.sku_id, cl.listing_id, cl.title AS listing_title, cl.selling_price, cl.status,
       lm.internal_sku_id, sm.source_product_key, p.title AS supplier_title, p.category AS supplier_category,
       p.price_now_num AS supplier_price_now, p.stock_status AS supplier_stock_status
FROM cl
LEFT JOIN lm ON cl.store_name = lm.map_store AND cl.sku_id = lm.marketplace_sku_key
LEFT JOIN sm ON lm.internal_sku_id = sm.src_internal
LEFT JOIN p ON sm.source_product_key = p.source_product_key
"""
)

# Newest import of each order line, repeats kept.
DEDUPED_ORDERS = """
SELECT * EXCLUDE (rk) FROM (
  SELECT *, rank() OVER (PARTITION BY store_name, order_number, sku_id ORDER BY imported_at DESC) AS rk
  FROM completed_orders) WHERE rk = 1
"""

# Newest import of each statement file.
DEDUPED_STATEMENTS = """
SELECT * EXCLUDE (rk) FROM (
  SELECT *, rank() OVER (PARTITION BY source_filename ORDER BY imported_at DESC) AS rk
  FROM statement_lines) WHERE rk = 1
"""

ORDER_STATEMENTS = "SELECT * FROM (" + DEDUPED_STATEMENTS + ") WHERE order_sn IS NOT NULL AND trim(order_sn, ' ') <> ''"

COMPLETED_LINES = (
    "SELECT * FROM ("
    + DEDUPED_ORDERS
    + ") WHERE lower(trim(status, ' ')) = 'completed' AND complete_time IS NOT NULL"
)

FEE_SUM = (
    "coalesce(commission, 0) + coalesce(ds_quality_inspection_fee, 0) + coalesce(fine, 0) + "
    "coalesce(warehouse_operation_fee, 0) + coalesce(warehouse_storage_fee, 0) + coalesce(ds_processing_fee, 0) + "
    "coalesce(lite_shipping_fee, 0) + coalesce(customer_service_discount_fee, 0) + coalesce(other_deductions, 0) + "
    "coalesce(billing_appeal, 0) + coalesce(compensations, 0)"
)

# Current order lines with gross_sales, order_fees (NULL without a statement row) and fee_share.
FEE_SHARES = (
    "WITH lines AS (SELECT *, CAST(coalesce(sold_qty * deal_price, 0) AS DECIMAL(38,6)) AS gross_sales FROM ("
    + DEDUPED_ORDERS
    + ")), st AS ("
    + ORDER_STATEMENTS
    + "), fees AS (SELECT trim(store_name, ' ') AS store_name, trim(order_sn, ' ') AS order_number, sum("
    + FEE_SUM
    + """) AS order_fees FROM st GROUP BY 1, 2),
og AS (SELECT store_name, order_number, sum(gross_sales) AS order_gross, count(*) AS order_lines
       FROM lines WHERE order_number IS NOT NULL GROUP BY 1, 2)
SELECT l.*, f.order_fees,
       CASE WHEN f.order_fees IS NULL THEN 0.0
            WHEN og.order_gross = 0 THEN CAST(f.order_fees AS DOUBLE) / og.order_lines
            ELSE CAST(f.order_fees AS DOUBLE) * CAST(l.gross_sales AS DOUBLE) / CAST(og.order_gross AS DOUBLE) END
         AS fee_share
FROM lines l
LEFT JOIN og ON l.store_name = og.store_name AND l.order_number = og.order_number
LEFT JOIN fees f ON l.store_name = f.store_name AND l.order_number = f.order_number
"""
)

ORDER_PROFIT = (
    "WITH shares AS ("
    + FEE_SHARES
    + "), ident AS ("
    + RESOLVED_IDENTITY
    + """), costs AS (SELECT store_name, sku_id, min(supplier_price_now) AS unit_cost FROM ident GROUP BY 1, 2)
SELECT l.store_name, order_number, l.sku_id, status, sold_qty, gross_sales, unit_cost, fee_share,
       CASE WHEN unit_cost IS NOT NULL AND sold_qty IS NOT NULL
            THEN CAST(gross_sales AS DOUBLE) - CAST(sold_qty * unit_cost AS DOUBLE) + fee_share END AS net_profit
FROM shares l LEFT JOIN costs c ON l.store_name = c.store_name AND l.sku_id = c.sku_id
"""
)

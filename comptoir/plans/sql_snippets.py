"""Shared pieces of the SQL statements that state the reports' results (DuckDB dialect)."""

#: Invoice lines with the decimal amount (2 places, half up), tiered discount and net.
PRICED_INVOICES_CTE = r"""
priced AS (
  SELECT *, CASE WHEN amount < 15 THEN 0 WHEN amount BETWEEN 15 AND 20 THEN 3
                 WHEN amount > 20 THEN 4 END AS reduction
  FROM (
    SELECT *, round(
        CAST(NULLIF(regexp_extract(Quantity, '^\s*([+-]?[0-9]+)\s*$', 1), '') AS DECIMAL(15,0))
      * CAST(NULLIF(regexp_extract(UnitPrice, '^\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$', 1), '')
             AS DECIMAL(22,8)), 2) AS amount
    FROM invoice_lines)
)"""

#: Day of an InvoiceDate that is YYYY-MM-DD alone or followed by a time.
INVOICE_DAY = r"""CASE WHEN regexp_full_match(InvoiceDate,
    '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?')
  THEN TRY_CAST(substr(InvoiceDate, 1, 10) AS DATE) END"""

#: Order lines joined to orders and products, with the 3-place decimal amount.
SALES_STAR_CTE = r"""
joined AS (
  SELECT l.orderlineid, l.orderid, l.productid, o.state, o.city, o.zipcode, o.campaignid,
         o.orderdate, p.productgroupname,
         round(CAST(l.numunits AS DECIMAL(10,0)) * CAST(l.totalprice AS DECIMAL(27,10)), 3)
           AS amount
  FROM order_lines l
  JOIN shop_orders o ON l.orderid = o.orderid
  JOIN products p ON l.productid = p.productid
)"""

#: Space-separated tokens of text_lines.value with String.split semantics.
TOKENS_CTE = r"""
tok AS (
  SELECT path, line_no, value,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ' +$', '') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS tokens
  FROM text_lines
)"""

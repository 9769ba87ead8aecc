"""SQL fragments shared by the check SQL of several jobs.

The check SQL states each job's result in portable SQL over views named
``listings`` and ``reviews``; tests run it in DuckDB and compare.
"""

# Numeric price: strip '$' and ',' and read a plain decimal number, else NULL.
PRICE_NUM_SQL = (
    "CASE WHEN regexp_full_match(replace(replace(price, '$', ''), ',', ''), "
    "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DOUBLE) END"
)

# Price band of a numeric price column named price_num, default bounds.
PRICE_BAND_SQL = (
    "CASE WHEN price_num < 50 THEN 'Budget' WHEN price_num < 150 THEN 'Mid-range' "
    "WHEN price_num >= 150 THEN 'Luxury' END"
)

# Sentiment score of a comments column, default word lists.
SENTIMENT_SQL = (
    "CAST(len(list_filter(regexp_extract_all(lower(comments), '[a-z]+'), "
    "lambda x: x IN ('amazing', 'enjoyed', 'excellent', 'fantastic', 'good', 'great', "
    "'lovely', 'nice', 'pleasant', 'wonderful'))) "
    "- len(list_filter(regexp_extract_all(lower(comments), '[a-z]+'), "
    "lambda x: x IN ('awful', 'bad', 'dirty', 'disappointing', 'hate', 'horrible', "
    "'noisy', 'poor', 'terrible', 'unpleasant'))) AS FLOAT)"
)

# Non-blank comment: not NULL and not empty after trimming spaces only.
NOT_BLANK_SQL = "(comments IS NOT NULL AND trim(comments, ' ') <> '')"

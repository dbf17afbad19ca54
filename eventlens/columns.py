"""Column names, fixed report parameters and segment names shared by the jobs.

Every job takes these as default arguments, so a caller can override any of them.
"""

from __future__ import annotations

# The six columns of a logged shopper action, in table order.
EVENT_COLUMNS = ["event_time", "event_type", "product_id", "price", "user_id", "user_session"]

# The raw event table also records which monthly export table each row was loaded into.
SOURCE_COLUMN = "source_table"
SHOP_COLUMNS = EVENT_COLUMNS + [SOURCE_COLUMN]

# Product attribute columns of the catalog.
ITEM_COLUMNS = ["product_id", "category_id", "category_code", "brand"]
ITEM_ATTRIBUTES = ["category_id", "category_code", "brand"]

# The customers table: event columns followed by the consolidated product attributes.
CUSTOMER_COLUMNS = EVENT_COLUMNS + ITEM_ATTRIBUTES

# Repeated events are detected within one shopper, product and action.
DEDUP_KEYS = ["event_type", "product_id", "user_id"]
# Events of one key are ordered by time, then price, then session.
DEDUP_ORDER = ["event_time", "price", "user_session"]
# An event at most this many seconds after its predecessor is a repeat.
DEDUP_SECONDS = 1

PURCHASE = "purchase"

# The report period of the time-series reports; both ends are included and the
# end is midnight at the start of 28 February.
REPORT_START = "2022-10-01 00:00:00"
REPORT_END = "2023-02-28 00:00:00"

# The fixed middle price band of the zoomed box plot (inclusive).
PRICE_BAND = ("1.59", "5.40")

# Monthly export tables are matched with this SQL LIKE pattern.
MONTHLY_TABLE_PATTERN = "data_202%"

# Purchase-count buckets: right-closed ranges (lower, upper]; None is unbounded.
FREQUENCY_EDGES = [0, 10, 20, 30, 40, None]
FREQUENCY_LABELS = ["0", "10", "20", "30", "40+"]
# Spend buckets: left-closed ranges [lower, upper); None is unbounded.
SPENDING_EDGES = [0, 50, 100, 150, 200, 250, None]
SPENDING_LABELS = ["0", "50", "100", "150", "200", "200+"]

# Names of the five customer segments, from the lowest to the highest ranked cluster.
SEGMENT_NAMES = [
    "Inactive",
    "New customers",
    "Occasional customers",
    "Loyal customers",
    "VIP customers",
]

HISTOGRAM_BINS = 20

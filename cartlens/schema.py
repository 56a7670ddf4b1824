"""Column names, types and code tables of the behaviour log."""

from pyspark.sql import types as T

# The eight columns of the raw behaviour log, in file order.
LOG_COLUMNS = [
    "event_time",
    "user_id",
    "item_id",
    "category",
    "behavior",
    "province",
    "price",
    "quantity",
]

LOG_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.StringType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("item_id", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("behavior", T.StringType(), True),
        T.StructField("province", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("quantity", T.IntegerType(), True),
    ]
)

# Columns added by cleaning, in output order.
DERIVED_COLUMNS = ["event_ts", "event_date", "event_hour", "pay_amount"]
CLEAN_COLUMNS = LOG_COLUMNS + DERIVED_COLUMNS

# A row is dropped by cleaning when any of these is NULL or empty text.
REQUIRED_TEXT_COLUMNS = ["user_id", "item_id", "category", "behavior", "province"]

# The declared layout of event_time.
EVENT_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

# Behaviour codes, matched exactly (case and spaces matter).
PV = "pv"
FAV = "fav"
CART = "cart"
BUY = "buy"
KNOWN_BEHAVIORS = [PV, FAV, CART, BUY]

# Chinese display names of the behaviour codes: view, favourite, add to cart, purchase.
BEHAVIOR_LABELS = {"pv": "浏览", "fav": "收藏", "cart": "加购", "buy": "购买"}

# Names of the six standard reports, in build order.
STANDARD_REPORTS = ["overall", "daily", "category", "province", "hourly", "top_items"]

DEFAULT_TOP_N = 10

# Exact money type: unit prices are converted to this decimal before multiplying
# and summing, so totals do not depend on partitioning or row order. Times an int it
# fits decimal(38,9) exactly.
MONEY_TYPE = T.DecimalType(27, 9)
# Prices from here on don't fit. They are whole numbers and are summed apart, as doubles.
MONEY_LIMIT = 1e18

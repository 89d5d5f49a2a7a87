"""Schemas of the order data model, as Spark DDL strings."""

TOPIC = "order-created"
ARCHIVE_TOPIC = "order-archive"

# Keyed records of the topic or of a folder with the same columns.
RECORD_DDL = (
    "key STRING, value STRING, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP"
)

# Raw order requests as received by the gateway.
REQUEST_DDL = "request_key STRING, received_at TIMESTAMP, value STRING"

# Producer log lines.
LOG_DDL = "log_file STRING, line_no BIGINT, value STRING"

ITEM_STRUCT = "struct<product_id:string,quantity:bigint,unit_price:decimal(18,2)>"

# Typed archive of older events.
ARCHIVE_DDL = (
    "order_id STRING, correlation_id STRING, customer_id STRING, "
    "items ARRAY<STRUCT<product_id: STRING, quantity: BIGINT, unit_price: DOUBLE>>, "
    "price DOUBLE, timestamp BIGINT"
)

# The six event fields in the order the service serialises them.
EVENT_FIELDS = ["order_id", "correlation_id", "customer_id", "items", "price", "timestamp"]

# Fields the contract requires.
REQUIRED_FIELDS = ["order_id", "customer_id", "items", "price", "timestamp"]

CURATED_COLUMNS = [
    "order_id", "correlation_id", "customer_id", "items", "price", "event_time",
    "order_date", "item_count", "total_quantity", "items_total", "price_delta",
]

FACT_ORDER_COLUMNS = [
    "order_id", "customer_id", "order_date", "event_time", "item_count",
    "total_quantity", "price", "items_total",
]

FACT_ITEM_COLUMNS = [
    "order_id", "item_pos", "product_id", "customer_id", "order_date", "quantity",
    "unit_price", "line_amount",
]

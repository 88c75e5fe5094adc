"""Explicit schemas for tables read from storage.

Schema inference is never used, which preserves leading zeros in article IDs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BYTE, SHORT = ByteType(), ShortType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
STRING, BINARY = StringType(), BinaryType()
DATE, TIMESTAMP = DateType(), TimestampType()
FLOAT_ARRAY = ArrayType(FloatType())


def schema(*parts: StructType, **columns: DataType) -> StructType:
    """Concatenate the given schemas and append ``columns`` as nullable fields, in order."""
    fields = [field for part in parts for field in part.fields]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


CUSTOMERS = schema(
    customer_id=STRING,
    fn=DOUBLE,
    active=DOUBLE,
    club_member_status=STRING,
    fashion_news_frequency=STRING,
    age=DOUBLE,
)
ARTICLES = schema(
    article_id=STRING,
    prod_name=STRING,
    product_type_name=STRING,
    product_group_name=STRING,
    colour_group_name=STRING,
    index_group_name=STRING,
    detail_desc=STRING,
)
PURCHASES = schema(
    t_dat=DATE,
    customer_id=STRING,
    article_id=STRING,
    price=DOUBLE,
    sales_channel_id=BYTE,
)
DELIVERY_KEY = schema(batch_id=LONG, row_no=INT)
PURCHASE_BATCHES = schema(DELIVERY_KEY, schema(exported_at=TIMESTAMP), PURCHASES)
PURCHASE_LINES = schema(line_id=LONG, file_name=STRING, line_no=INT, raw_line=STRING)
SUBMITTED_LISTS = schema(
    customer_id=STRING, model_name=STRING, slot=INT, article_id=STRING
)
LOOKUP_REQUESTS = schema(request_id=LONG, requested_at=TIMESTAMP, customer_id=STRING)

INPUTS = {
    "customers": CUSTOMERS,
    "articles": ARTICLES,
    "purchases": PURCHASES,
    "purchase_batches": PURCHASE_BATCHES,
    "purchase_csv": PURCHASE_LINES,
    "ranked_lists": SUBMITTED_LISTS,
    "lookup_requests": LOOKUP_REQUESTS,
}

CLEAN_CUSTOMERS = schema(
    customer_id=STRING,
    fn=BYTE,
    active=BYTE,
    club_member_status=STRING,
    fashion_news_frequency=STRING,
    age=SHORT,
)
DELIVERED_PURCHASES = schema(DELIVERY_KEY, PURCHASES)
CUSTOMER_FEATURES = schema(
    customer_id=STRING,
    age=SHORT,
    age_group=STRING,
    total_purchases=LONG,
    unique_articles=LONG,
    avg_price=DOUBLE,
    preferred_channel=BYTE,
    recency_days=INT,
    purchase_frequency=DOUBLE,
)
ARTICLE_FEATURES = schema(
    article_id=STRING,
    prod_name=STRING,
    global_popularity=LONG,
    unique_buyers=LONG,
    avg_price_sold=DOUBLE,
    global_rank=LONG,
)
GENERATION_POPULARITY = schema(
    age_group=STRING, article_id=STRING, purchase_count=LONG, rank_in_generation=LONG
)
INTERACTIONS = schema(customer_id=STRING, article_id=STRING, interaction_count=LONG)
RECOMMENDATIONS = schema(customer_id=STRING, rank=LONG, article_id=STRING)
LOOKUP_RESPONSES = schema(
    request_id=LONG,
    rank=LONG,
    customer_id=STRING,
    article_id=STRING,
    name=STRING,
    category=STRING,
    color=STRING,
)

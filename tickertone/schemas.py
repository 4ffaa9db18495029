"""Declared schemas for every input and stored table.

Declaring schemas (instead of inferring them) keeps scans cheap at scale,
lets Parquet prune columns, and makes JSON and CSV parsing deterministic.
"""

from pyspark.sql import types as T

AWARD = T.StructType([
    T.StructField("coin_price", T.LongType()),
    T.StructField("count", T.LongType()),
])

# The seventeen fields of a crawled post, in dump order.
SUBMISSION = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("permalink", T.StringType()),
    T.StructField("link_flair_text", T.StringType()),
    T.StructField("is_video", T.BooleanType()),
    T.StructField("created", T.LongType()),
    T.StructField("retrieved_on", T.LongType()),
    T.StructField("score", T.LongType()),
    T.StructField("ups", T.LongType()),
    T.StructField("downs", T.LongType()),
    T.StructField("upvote_ratio", T.DoubleType()),
    T.StructField("num_comments", T.LongType()),
    T.StructField("total_awards_received", T.LongType()),
    T.StructField("all_awardings", T.ArrayType(AWARD)),
])

KEYWORDS = T.StructType([
    T.StructField("keyword", T.StringType()),
    T.StructField("ticker", T.StringType()),
])

# A record of a message topic, as a Kafka source exposes it.
MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The JSON body of a live post message.
POST_MESSAGE = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("created_date", T.StringType()),
    T.StructField("ups", T.LongType()),
    T.StructField("link_flair_text", T.StringType()),
    T.StructField("sum_coin", T.LongType()),
    T.StructField("score", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("ticker", T.StringType()),
])

# The twelve measures of a daily bar, in message order.
BAR_MEASURES = [
    "close", "high", "low", "open", "volume", "adjClose", "adjHigh", "adjLow",
    "adjOpen", "adjVolume", "divCash", "splitFactor",
]

# One bar object of a price message.
BAR = T.StructType(
    [T.StructField("date", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in BAR_MEASURES]
)

# A landed daily bar history row.
PRICE_BAR = T.StructType([T.StructField("ticker", T.StringType())] + list(BAR.fields))

# Rows of company news exported per ticker for labelling.
COMPANY_NEWS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("ups", T.LongType()),
    T.StructField("link_flair_text", T.StringType()),
    T.StructField("sum_coin", T.LongType()),
    T.StructField("score", T.LongType()),
    T.StructField("num_comments", T.LongType()),
])

DAILY_SENTIMENT = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("overall_score", T.DoubleType()),
    T.StructField("sentiment_index", T.DoubleType()),
])

DAILY_FACTS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("sentiment_index", T.DoubleType()),
])

PREDICTION = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("predicted_close", T.FloatType()),
])

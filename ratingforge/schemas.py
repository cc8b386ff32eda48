"""Schemas of the crawl tables and of the XML payloads."""

from pyspark.sql import types as T


def _fields(*pairs):
    return T.StructType([T.StructField(name, kind, True) for name, kind in pairs])


CATALOGUE = _fields(
    ("item_id", T.LongType()), ("item_type", T.StringType()), ("name", T.StringType()),
    ("year_published", T.StringType()), ("image", T.StringType()),
    ("thumbnail", T.StringType()), ("ratings_count", T.IntegerType()))

RESPONSE_LOG = _fields(
    ("raw_id", T.LongType()), ("url", T.StringType()), ("status", T.StringType()),
    ("body", T.StringType()), ("fetched_at", T.TimestampType()))

FETCH_OUTCOMES = _fields(
    ("raw_id", T.LongType()), ("url", T.StringType()), ("code", T.IntegerType()),
    ("body", T.StringType()), ("error", T.StringType()), ("fetched_at", T.TimestampType()))

ITEM_RATINGS = _fields(
    ("rating_id", T.LongType()), ("username", T.StringType()), ("user_id", T.LongType()),
    ("item_id", T.LongType()), ("rating", T.DoubleType()), ("comment", T.StringType()))

USER_FACTORS = _fields(("user_id", T.LongType()), ("features", T.ArrayType(T.FloatType())))
ITEM_FACTORS = _fields(("item_id", T.LongType()), ("features", T.ArrayType(T.FloatType())))

SCORE_REQUESTS = _fields(
    ("request_id", T.LongType()), ("username", T.StringType()), ("item_id", T.LongType()))

REQUESTS = _fields(
    ("seq", T.LongType()), ("page", T.IntegerType()), ("batch", T.LongType()),
    ("ids", T.ArrayType(T.LongType())), ("include_stats", T.BooleanType()),
    ("url", T.StringType()))

RATE_EVENTS = _fields(
    ("event", T.StringType()), ("entityType", T.StringType()), ("entityId", T.StringType()),
    ("targetEntityType", T.StringType()), ("targetEntityId", T.StringType()),
    ("properties", _fields(("rating", T.FloatType()))))

RATING_TRIPLES = _fields(("user", T.IntegerType()), ("item", T.IntegerType()),
                         ("rating", T.FloatType()))

TABLES = {
    "catalogue": CATALOGUE,
    "response_log": RESPONSE_LOG,
    "fetch_outcomes": FETCH_OUTCOMES,
    "item_ratings": ITEM_RATINGS,
    "user_factors": USER_FACTORS,
    "item_factors": ITEM_FACTORS,
    "score_requests": SCORE_REQUESTS,
}

# Name of the column that receives a payload the XML reader cannot parse.
CORRUPT_COLUMN = "_corrupt_record"

_S = T.StringType()

# Payload tree: root `items`, children `item` with attributes `type` and `id`,
# `name` elements, `yearpublished@value`, `image`, `thumbnail` and a
# `comments` element holding `comment` elements.  Attributes carry a leading
# underscore.  Every leaf is read as text; numbers are cast after filtering.
PAYLOAD = T.StructType([
    T.StructField("item", T.ArrayType(T.StructType([
        T.StructField("_id", _S),
        T.StructField("_type", _S),
        T.StructField("name", T.ArrayType(T.StructType([
            T.StructField("_type", _S), T.StructField("_value", _S)]))),
        T.StructField("yearpublished", T.StructType([T.StructField("_value", _S)])),
        T.StructField("image", _S),
        T.StructField("thumbnail", _S),
        T.StructField("comments", T.StructType([
            T.StructField("_page", _S),
            T.StructField("_totalitems", _S),
            T.StructField("comment", T.ArrayType(T.StructType([
                T.StructField("_username", _S),
                T.StructField("_rating", _S),
                T.StructField("_value", _S)]))),
        ])),
    ]))),
    T.StructField(CORRUPT_COLUMN, _S),
])

# Reader options: keep malformed payloads visible instead of failing, keep
# spaces inside values, and use a text tag that cannot clash with the
# `value` attributes of `name`, `yearpublished` and `comment`.
PAYLOAD_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "ignoreSurroundingSpaces": "false",
    "valueTag": "_text",
    "attributePrefix": "_",
}

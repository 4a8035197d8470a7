"""Column names and schemas shared by every job."""

from pyspark.sql.types import (BinaryType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

# The six profile attributes of a user, in table order.
PROFILE = ["gender", "age", "occupation", "city_category", "stay_in_current_city_years",
           "marital_status"]

# The product part of a sale.
PRODUCT = ["product_id", "product_category_1", "product_category_2", "product_category_3",
           "purchase"]

# The twelve positional fields of a sale line, in line order.
SALE_FIELDS = ["user_id", "product_id", "gender", "age", "occupation", "city_category",
               "stay_in_current_city_years", "marital_status", "product_category_1",
               "product_category_2", "product_category_3", "purchase"]

# Positions read as 32-bit integers with a zero fallback.
INT_POSITIONS = [0, 4, 7, 8, 9, 10]
AMOUNT_POSITION = 11
MIN_FIELDS = 12

# A parsed sale row: record order plus the twelve fields.
SALE_COLUMNS = ["seq"] + SALE_FIELDS

# The per-user totals table, in declared order.
USER_SALES_COLUMNS = ["user_id"] + PROFILE + ["money_spend", "no_of_purchase"]

# Declared text lengths of the per-user table; longer text is cut on read.
DECLARED_LENGTHS = {"gender": 100, "age": 200, "city_category": 100,
                    "stay_in_current_city_years": 5}

MESSAGE_SCHEMA = StructType([
    StructField("key", StringType()),
    StructField("value", StringType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
])

MESSAGE_ID = ["topic", "partition", "offset"]

SALE_DETAIL_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("user_id", IntegerType()),
    StructField("product_id", StringType()),
    StructField("gender", StringType()),
    StructField("age", StringType()),
    StructField("occupation", IntegerType()),
    StructField("city_category", StringType()),
    StructField("stay_in_current_city_years", StringType()),
    StructField("marital_status", IntegerType()),
    StructField("product_category_1", IntegerType()),
    StructField("product_category_2", IntegerType()),
    StructField("product_category_3", IntegerType()),
    StructField("purchase", DoubleType()),
    StructField("batch_time", TimestampType()),
])

USER_SALES_SCHEMA = StructType([
    StructField("user_id", IntegerType()),
    StructField("gender", StringType()),
    StructField("age", StringType()),
    StructField("occupation", IntegerType()),
    StructField("city_category", StringType()),
    StructField("stay_in_current_city_years", StringType()),
    StructField("marital_status", IntegerType()),
    StructField("money_spend", DoubleType()),
    StructField("no_of_purchase", LongType()),
])

CELL_SCHEMA = StructType([
    StructField("row_key", BinaryType()),
    StructField("family", StringType()),
    StructField("qualifier", StringType()),
    StructField("value", BinaryType()),
    StructField("version", LongType()),
])

# Column family and cell qualifiers of the per-user store, with the encoding
# of each value: UTF-8 text, 4-byte int, 8-byte IEEE double or 8-byte long.
CELL_FAMILY = "fields"
CELL_COLUMNS = [
    ("gender", "Gender", "text"),
    ("age", "Age", "text"),
    ("occupation", "Occupation", "int"),
    ("city_category", "City_Category", "text"),
    ("stay_in_current_city_years", "Stay_In_Current_City_Years", "text"),
    ("marital_status", "Marital_Status", "int"),
    ("money_spend", "Money_Spend", "double"),
    ("no_of_purchase", "No_of_Purchase", "long"),
]

"""Hand-written transaction rows (made up for the tests) covering every rule."""

from pyspark.sql import types as T

SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("branch_name", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("txn_date", T.StringType()),
    ]
)

# (copies, row, expected validation_errors or None when valid)
ROWS = [
    (2, (1, "C1", " north ", "USD", "100.50", 2.0, "2024-01-05"), None),
    (1, (1, "C1", "north", "USD", "100.50", 2.0, "2024-01-05"), None),
    (1, (2, "C2", "south", "usd", "20", 0.0, "2021-01-01"), None),
    (1, (3, "C3", "east", " Eur$ ", "-0.00", 1.0, "2024-12-30 23:59:59"), None),
    (1, (4, None, "west", "USD", "1", 1.0, "2024-01-05"), "Null values; Missing customer id"),
    (1, (5, "  ", "west", "USD", "1", 1.0, "2024-01-05"), "Missing customer id"),
    (1, (6, "C6", None, "USD", "1", 1.0, "2024-01-05"), "Null values"),
    (1, (7, "C7", "west", "USD", "1", 1.0, "2024-02-30"), "Invalid dates"),
    (1, (8, "C8", "west", "USD", "1,200.50", 1.0, "2024-01-05"), "Invalid numeric data"),
    (1, (9, "C9", "west", "USD", "-5", -1.0, "2024-01-05"), "Negative amounts; Negative amounts"),
    (1, (10, "C10", "west", "USD", " 12", 1.0, "2024-01-05"), "Invalid numeric data"),
    (
        2,
        (11, "", None, "USD", "abc", -1.0, "junk"),
        "Null values; Invalid dates; Invalid numeric data; Negative amounts; Missing customer id",
    ),
]


def frame(spark):
    rows = [row for copies, row, _ in ROWS for _ in range(copies)]
    return spark.createDataFrame(rows, SCHEMA)

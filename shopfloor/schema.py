"""The telemetry reading: nine nullable fields, shared by every source."""

from pyspark.sql import types as T

# The nine reading columns, in schema order.
READING_COLUMNS = [
    "machine_id",
    "temperature",
    "pressure",
    "vibration",
    "power_consumption",
    "production_rate",
    "defect_rate",
    "timestamp",
    "shift",
]

# The six sensor measures (all doubles).
MEASURE_COLUMNS = READING_COLUMNS[1:7]

READING_SCHEMA = T.StructType(
    [
        T.StructField("machine_id", T.IntegerType(), True),
        T.StructField("temperature", T.DoubleType(), True),
        T.StructField("pressure", T.DoubleType(), True),
        T.StructField("vibration", T.DoubleType(), True),
        T.StructField("power_consumption", T.DoubleType(), True),
        T.StructField("production_rate", T.DoubleType(), True),
        T.StructField("defect_rate", T.DoubleType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("shift", T.StringType(), True),
    ]
)

# Output schema of windowed metrics (batch and stream share it).
WINDOW_METRICS_COLUMNS = [
    "window_start",
    "window_end",
    "machine_id",
    "shift",
    "avg_defect_rate",
    "avg_temperature",
    "avg_vibration",
    "readings_count",
]

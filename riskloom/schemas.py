"""Table schemas, and the names and order of the model input features."""

from collections.abc import Sequence

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING, BOOLEAN = StringType(), BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

WINDOW_DAYS = (1, 7, 28)


def schema(*parts: StructType, **fields: DataType) -> StructType:
    """Build a schema by concatenating the schemas in `parts` and appending `fields`."""
    extra_fields = [StructField(name, data_type) for name, data_type in fields.items()]
    return StructType([field for part in parts for field in part] + extra_fields)


def card_window_fields(window_days: Sequence[int] = WINDOW_DAYS) -> StructType:
    """Return the schema of a card's transaction count and mean amount per window length."""
    return schema(
        *(
            schema(**{f"card_count_{n}d": BIGINT, f"card_mean_{n}d": DOUBLE})
            for n in window_days
        )
    )


def risk_window_fields(
    entity: str = "device", window_days: Sequence[int] = WINDOW_DAYS
) -> StructType:
    """Return the schema of an entity's labelled-row count and fraud rate per window length."""
    return schema(
        *(
            schema(**{f"{entity}_count_{n}d": BIGINT, f"{entity}_risk_{n}d": DOUBLE})
            for n in window_days
        )
    )


def encoded_name(column: str) -> str:
    """Return the name of the target-encoded column for a categorical column."""
    return f"enc_{column}"


SCORING_FILE = schema(
    card_id=BIGINT,
    tx_date=DATE,
    tx_hour=INT,
    amount=DOUBLE,
    gender=STRING,
    device=STRING,
    merchant=STRING,
    city=STRING,
    card_type=STRING,
    credit_line=BIGINT,
    interest_rate=DOUBLE,
    status=STRING,
    is_prime=BOOLEAN,
    discount=DOUBLE,
    cashback=DOUBLE,
)
TRAINING_FILE = schema(SCORING_FILE, is_fraud=BOOLEAN)
NEW_TRANSACTIONS = schema(schema(tx_id=BIGINT), SCORING_FILE)
CARD_TRANSACTIONS = schema(schema(tx_id=BIGINT), TRAINING_FILE)
FILE_LINES = schema(file_name=STRING, line_no=BIGINT, line_text=STRING)
LABEL_REPORTS = schema(
    report_id=BIGINT,
    tx_id=BIGINT,
    reported_at=TIMESTAMP,
    is_fraud=BOOLEAN,
    channel=STRING,
    remark=STRING,
)
DEVICE_LOOKUP = schema(schema(device=STRING), risk_window_fields())
ENCODING_ROWS = schema(
    row_id=BIGINT,
    is_fraud=BOOLEAN,
    gender=STRING,
    tx_hour=INT,
    device=STRING,
    merchant=STRING,
    city=STRING,
    day_gap=INT,
    card_type=STRING,
    status=STRING,
    is_prime=BOOLEAN,
    weekday=INT,
)
MODEL_WEIGHTS = schema(feature=STRING, feature_no=INT, weight=DOUBLE)
BAND_CUTS = schema(model_name=STRING, split_name=STRING, band=INT, cut=DOUBLE)
BACKTEST_SCORES = schema(
    tx_id=BIGINT,
    model_name=STRING,
    split_name=STRING,
    card_id=BIGINT,
    tx_date=DATE,
    is_fraud=BOOLEAN,
    score=DOUBLE,
)

# Maps each column to its header name in Spanish-language exports.
SPANISH_HEADERS = {
    "card_id": "ID_USER",
    "tx_date": "fecha",
    "tx_hour": "hora",
    "amount": "monto",
    "gender": "genero",
    "device": "dispositivo",
    "merchant": "establecimiento",
    "city": "ciudad",
    "card_type": "tipo_tc",
    "credit_line": "linea_tc",
    "interest_rate": "interes_tc",
    "status": "status_txn",
    "is_prime": "is_prime",
    "discount": "dcto",
    "cashback": "cashback",
    "is_fraud": "fraude",
}

# The 31 input features in the order that models expect: numeric measures, flags, card window
# features, device window features and the target encodings of ten categorical columns.
MEASURES = ("amount", "credit_line", "interest_rate", "discount", "cashback")
FLAGS = ("is_weekend", "is_night", "merchant_missing", "city_missing")
CARD_WINDOWS = tuple(card_window_fields().names)
DEVICE_WINDOWS = tuple(risk_window_fields().names)
CATEGORIES = (
    "gender",
    "tx_hour",
    "device",
    "merchant",
    "day_gap",
    "city",
    "card_type",
    "status",
    "is_prime",
    "weekday",
)
MODEL_INPUTS = (
    *MEASURES,
    *FLAGS,
    *CARD_WINDOWS,
    *DEVICE_WINDOWS,
    *map(encoded_name, CATEGORIES),
)

# Categorical columns present in raw transactions, before feature engineering.
SOURCE_CATEGORIES = tuple(name for name in CATEGORIES if name in SCORING_FILE.names)

# Scores are evaluated separately for every combination of these columns.
SCORE_GROUPS = ("model_name", "split_name")

"""Explicit schemas for all inputs. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
DATE = DateType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()


def struct_of(**fields: DataType) -> StructType:
    """Build a StructType of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Fields that a device may report in a single reading.
READING_FIELDS = {
    "heart_rate": DOUBLE,
    "temperature": DOUBLE,
    "oxygen_saturation": DOUBLE,
    "blood_pressure_systolic": INT,
    "blood_pressure_diastolic": INT,
    "respiratory_rate": INT,
    "activity_level": STRING,
    "hrv": DOUBLE,
    "bmi": DOUBLE,
    "age": INT,
    "weight_kg": DOUBLE,
    "height_m": DOUBLE,
}

# Study export columns used as features to predict respiratory rate.
STUDY_MEASURES = {
    "heart_rate": DOUBLE,
    "temperature": DOUBLE,
    "oxygen_saturation": DOUBLE,
    "blood_pressure_systolic": INT,
    "blood_pressure_diastolic": INT,
    "age": INT,
    "weight_kg": DOUBLE,
    "height_m": DOUBLE,
    "derived_hrv": DOUBLE,
    "derived_pulse_pressure": DOUBLE,
    "derived_bmi": DOUBLE,
    "derived_map": DOUBLE,
}

# Columns of a study export, in file order.
EXPORT_FIELDS = {
    "patient_no": BIGINT,
    "recorded_at": STRING,
    "gender": STRING,
    "risk_category": STRING,
    "respiratory_rate": DOUBLE,
    **STUDY_MEASURES,
}

# Input features of an anomaly scorer, in order.
SCORER_INPUTS = (
    "heart_rate",
    "temperature",
    "oxygen_saturation",
    "blood_pressure_systolic",
    "blood_pressure_diastolic",
    "hrv",
    "age",
    "weight_kg",
    "height_m",
)

MESSAGE = struct_of(
    record_id=BIGINT, msg_key=STRING, payload=STRING, arrived_at=TIMESTAMP
)

READING = struct_of(
    record_id=BIGINT,
    msg_key=STRING,
    message_id=STRING,
    patient_id=STRING,
    event_time=TIMESTAMP,
    arrived_at=TIMESTAMP,
    **READING_FIELDS,
)

# A reading nested in a scored batch. `extras` is a JSON object of the fields that have no column.
EVENT = struct_of(
    message_id=STRING, event_time=TIMESTAMP, **READING_FIELDS, extras=STRING
)

PREDICTION = struct_of(anomaly=BOOLEAN, score=DOUBLE, risk_level=STRING)

RESULT = struct_of(
    record_id=BIGINT,
    msg_key=STRING,
    patient_id=STRING,
    batch_size=INT,
    batch_time=TIMESTAMP,
    arrived_at=TIMESTAMP,
    events=ArrayType(EVENT),
    predictions=ArrayType(PREDICTION),
)

# `opened_at` and `model_name` are null when they were not available to the archiving job.
ARCHIVE = struct_of(
    record_id=BIGINT,
    patient_id=STRING,
    batch_size=INT,
    opened_at=TIMESTAMP,
    batch_time=TIMESTAMP,
    arrived_at=TIMESTAMP,
    emitted_at=TIMESTAMP,
    model_name=STRING,
    events=ArrayType(EVENT),
    predictions=ArrayType(PREDICTION),
    has_anomaly=BOOLEAN,
    archive_date=DATE,
    micro_batch=BIGINT,
)

EXPORT_ROW = struct_of(row_no=BIGINT, **EXPORT_FIELDS)

LOADED_LINE = struct_of(file_name=STRING, **EXPORT_FIELDS)

CSV_LINE = struct_of(line_id=BIGINT, file_name=STRING, line_no=INT, line_text=STRING)

ROSTER = struct_of(
    patient_id=STRING, age=INT, gender=STRING, weight_kg=DOUBLE, height_m=DOUBLE
)

MODEL = struct_of(
    model_name=STRING,
    input_names=ArrayType(STRING),
    layers=ArrayType(
        struct_of(
            activation=STRING,
            weights=ArrayType(ArrayType(DOUBLE)),
            bias=ArrayType(DOUBLE),
        )
    ),
)

TABLES = {
    "sensor_raw": MESSAGE,
    "sensor_readings": READING,
    "inference_request": MESSAGE,
    "inference_result": RESULT,
    "vitals_dataset": EXPORT_ROW,
    "vitals_csv": CSV_LINE,
    "patient_roster": ROSTER,
    "model_store": MODEL,
}

"""Table layouts of the hospital data: raw extracts, stored tables and the purge requests."""

from __future__ import annotations

from pyspark.sql import types as T

PATIENT_KEY = "patient_id"
BILL_KEY = "bill_id"
DATE_COLUMNS = ("admission_date", "discharge_date")
AMOUNT_COLUMNS = ("treatment_cost", "medication_cost", "total_amount")
PATIENT_TEXT_COLUMNS = ("name", "gender", "diagnosis", "admission_date", "discharge_date", "ward")
BILL_TEXT_COLUMNS = ("patient_id", "payment_status", "insurance_provider")

PATIENTS_RAW = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.DoubleType()),
        T.StructField("gender", T.StringType()),
        T.StructField("diagnosis", T.StringType()),
        T.StructField("admission_date", T.StringType()),
        T.StructField("discharge_date", T.StringType()),
        T.StructField("ward", T.StringType()),
    ]
)

BILLING_RAW = T.StructType(
    [
        T.StructField("bill_id", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("treatment_cost", T.DoubleType()),
        T.StructField("medication_cost", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_status", T.StringType()),
        T.StructField("insurance_provider", T.StringType()),
    ]
)

MONEY = T.DecimalType(10, 2)

PATIENTS_STORED = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("diagnosis", T.StringType()),
        T.StructField("admission_date", T.DateType()),
        T.StructField("discharge_date", T.DateType()),
        T.StructField("ward", T.StringType()),
    ]
)

BILLING_STORED = T.StructType(
    [
        T.StructField("bill_id", T.StringType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("treatment_cost", MONEY),
        T.StructField("medication_cost", MONEY),
        T.StructField("total_amount", MONEY),
        T.StructField("payment_status", T.StringType()),
        T.StructField("insurance_provider", T.StringType()),
    ]
)

# Declared text limits of the stored tables, in characters (VARCHAR sizes of the store).
PATIENT_TEXT_LIMITS = {"patient_id": 50, "name": 255, "gender": 50, "diagnosis": 255, "ward": 100}
BILL_TEXT_LIMITS = {"bill_id": 50, "patient_id": 50, "payment_status": 100, "insurance_provider": 255}

# Column DDL of the two stored tables, in table order.
PATIENTS_DDL = (
    "patient_id STRING, name STRING, age INT, gender STRING, diagnosis STRING, "
    "admission_date DATE, discharge_date DATE, ward STRING"
)
BILLING_DDL = (
    "bill_id STRING, patient_id STRING, treatment_cost DECIMAL(10,2), medication_cost DECIMAL(10,2), "
    "total_amount DECIMAL(10,2), payment_status STRING, insurance_provider STRING"
)

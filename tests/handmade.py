"""Small hand-made hospital tables with known answers, including awkward rows.

All names, ids and amounts are made up for the tests.
"""

from __future__ import annotations

from admitflow.schemas import BILLING_RAW, PATIENTS_RAW

# Raw admissions as they would be read from a header CSV without any missing-value mapping:
# a repeated row, a missing age, a missing gender and admission date, a placeholder ward,
# a row whose dates are both unreadable, and all three date forms.
PATIENT_ROWS = [
    ("P1", "Ada Roe", 70.0, "Female", "Stroke", "2025-01-10", "2025-01-20", "ICU"),
    ("P2", "Bo Lind", 60.0, "Male", "Asthma", "01/31/2025", "05-Feb-25", "General"),
    ("P2", "Bo Lind", 60.0, "Male", "Asthma", "01/31/2025", "05-Feb-25", "General"),
    ("P3", "Cy Oak", None, "Male", "Stroke", "03-Mar-25", "2025-03-06", "ICU"),
    ("P4", "Di Moss", 25.0, "", "Fracture", "", "2025-03-09", "General"),
    ("P5", "Ed Park", 81.0, "Female", "", "", "not-a-date", "Surgery"),
    ("P6", "Flo Kim", 40.0, "Female", "Asthma", "2025-03-15", "2025-03-16", "None"),
    ("P7", "Gus Ray", 63.0, "Male", "Stroke", "2025-03-20", "2025-03-27", "ICU"),
]

# Raw bills: a missing treatment cost, a repeated row, a high outlier, an unknown patient,
# and a bill with an empty patient id and status.
BILL_ROWS = [
    ("B1", "P1", 100.0, 10.0, 110.0, "Pending", "Alpha"),
    ("B2", "P1", 200.0, 20.0, 220.0, "Paid", "None"),
    ("B3", "P2", 300.0, 30.0, 330.0, "Pending", "Beta"),
    ("B4", "P3", None, 40.0, 440.0, "Pending", "Alpha"),
    ("B5", "P7", 500.0, 50.0, 550.0, "Insurance Claimed", "Beta"),
    ("B5", "P7", 500.0, 50.0, 550.0, "Insurance Claimed", "Beta"),
    ("B6", "P7", 6000.0, 600.0, 6600.0, "Insurance Claimed", "Alpha"),
    ("B7", "P99", 400.0, 40.0, 440.0, "Paid", "Beta"),
    ("B8", "", 250.0, 25.0, 275.0, "", "Alpha"),
]


def raw_patients(spark):
    return spark.createDataFrame(PATIENT_ROWS, PATIENTS_RAW)


def raw_bills(spark):
    return spark.createDataFrame(BILL_ROWS, BILLING_RAW)

"""Small hand-built till tables covering the export's edge cases.

All rows are made up for the tests.  Every row belongs to till ``store-0``;
``as_stores`` copies them to more tills to check that tills stay apart.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal as D

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.tables import SCHEMAS

TICKETS = [
    # id, date_creation, date_update, user_id, is_annule
    (1, datetime(2024, 3, 1, 9, 5, 3), datetime(2024, 3, 1, 9, 5, 3), 1, 0),
    (2, datetime(2024, 3, 1, 0, 0, 0), datetime(2024, 3, 1, 0, 0, 0), None, None),
    (3, datetime(2024, 3, 1, 23, 59, 59), datetime(2024, 3, 2, 0, 10, 0), 99, 0),
    (4, datetime(2024, 3, 1, 12, 0, 0), datetime(2024, 3, 1, 12, 0, 0), 1, 1),
    (5, datetime(2024, 3, 2, 0, 0, 0), datetime(2024, 3, 2, 0, 0, 0), 2, 0),
    (6, datetime(2024, 3, 1, 9, 5, 3), datetime(2024, 3, 1, 9, 5, 3), 2, 0),
    (7, datetime(2024, 3, 1, 15, 0, 0), datetime(2024, 3, 1, 15, 0, 0), 1, 0),
    (8, None, None, 1, 0),
    (9, datetime(2024, 2, 29, 18, 30, 0), datetime(2024, 3, 1, 8, 0, 0), 1, 0),
]

LINES = [
    # mvm_caisse_id, idx_element, article_id, libelle, quantite, mtt_total, is_annule
    (1, 2, 101, "Café", D("2"), D("22"), 0),
    (1, 1, 102, "Tea, mint", D("3"), D("10"), None),
    (1, 3, 103, "voided", D("1"), D("5"), 1),
    (1, 4, 104, "free", D("1"), D("0"), 0),
    (1, 5, 105, "no amount", D("1"), None, 0),
    (2, 1, 106, "zero qty", D("0"), D("7.5"), 0),
    (2, 2, 107, "null qty", None, D("0.03"), 0),
    (3, 1, 101, "refund", D("-1"), D("-11"), 0),
    (3, 2, 108, "tiny", D("1"), D("0.004"), 0),
    (4, 1, 101, "Café", D("1"), D("11"), 0),
    (5, 1, 101, "Café", D("1"), D("11"), 0),
    (6, 1, 109, '12" pizza', D("2"), D("2.01"), 0),
    (6, 2, 110, "flag two", D("1"), D("4"), 2),
    (8, 1, 101, "Café", D("1"), D("11"), 0),
    (9, 1, 101, "Café", D("0.5"), D("5.5"), 0),
    (77, 1, 101, "orphan", D("1"), D("11"), 0),
]

CASHIERS = [(1, "amal"), (2, "sam")]

# Expected export of 2024-03-01 at 10% VAT, dated by creation time.
GOLDEN_CSV = (
    "ART_ID,VTE_DATE_HEURE,VTE_HEURE,ART_LIBELLE,VTE_QUANTITE,VTE_PRIX_DE_VENTE,TOTAL_TTC,TOTAL_HT,TOTAL_TVA,VTE_ORDRE,USR_NOM\r\n"
    "106,2024-03-01 00:00:00,0:00:00,zero qty,0.000,,7.50,6.82,0.68,2,\r\n"
    "107,2024-03-01 00:00:00,0:00:00,null qty,,,0.03,0.03,0.00,2,\r\n"
    '102,2024-03-01 09:05:03,9:05:03,"Tea, mint",3.000,3.33,10.00,9.09,0.91,1,amal\r\n'
    "101,2024-03-01 09:05:03,9:05:03,Café,2.000,11.00,22.00,20.00,2.00,1,amal\r\n"
    '109,2024-03-01 09:05:03,9:05:03,"12"" pizza",2.000,1.01,2.01,1.83,0.18,6,sam\r\n'
    "101,2024-03-01 23:59:59,23:59:59,refund,-1.000,11.00,-11.00,-10.00,-1.00,3,\r\n"
    "108,2024-03-01 23:59:59,23:59:59,tiny,1.000,0.00,0.00,0.00,0.00,3,\r\n"
)


def frame(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[name])


def as_stores(spark: SparkSession, devices=("store-0",)) -> dict[str, DataFrame]:
    """The fixture tables, copied once per till in ``devices``."""
    tickets = [(d, *r) for d in devices for r in TICKETS]
    lines = [(d, *r) for d in devices for r in LINES]
    cashiers = [(d, *r) for d in devices for r in CASHIERS]
    stores = [(d, f"Shop {d}", "23:30", None, None, "https://upload.invalid/x", None, None, 120) for d in devices]
    return {
        "tickets": frame(spark, "tickets", tickets),
        "ticket_lines": frame(spark, "ticket_lines", lines),
        "cashiers": frame(spark, "cashiers", cashiers),
        "stores": frame(spark, "stores", stores),
        "outcomes": frame(spark, "outcomes", []),
        "commands": frame(spark, "commands", []),
    }


def write_snapshot(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> str:
    """Write tables as ``<folder>/<name>.parquet`` tables."""
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder

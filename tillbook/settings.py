"""Defaults and fixed vocabulary shared by every job."""

from __future__ import annotations

from decimal import Decimal

# VAT percent applied when a store sets none.
DEFAULT_VAT_RATE = Decimal("10")

# Ticket time that dates a sale when a store sets none.
DEFAULT_DATE_COL = "date_creation"

# The two ticket times a store may date its sales by.
SALE_TIME_COLUMNS = ("date_creation", "date_update")

# Daily export time used when a store's schedule is missing or malformed.
DEFAULT_SCHEDULE = "23:30"
DEFAULT_SCHEDULE_HOUR = 23
DEFAULT_SCHEDULE_MINUTE = 30

# Default length of a trailing backfill, in days.
DEFAULT_BACKFILL_DAYS = 30

# Upload settings used when a store leaves them unset.
DEFAULT_UPLOAD_FIELD = "file"
UNSET_URL_PLACEHOLDER = "CHANGE_ME"
URL_NOT_CONFIGURED = "[api] url is not configured"

# The export's column names, in file order: the external contract of the CSV.
EXPORT_COLUMNS = (
    "ART_ID",
    "VTE_DATE_HEURE",
    "VTE_HEURE",
    "ART_LIBELLE",
    "VTE_QUANTITE",
    "VTE_PRIX_DE_VENTE",
    "TOTAL_TTC",
    "TOTAL_HT",
    "TOTAL_TVA",
    "VTE_ORDRE",
    "USR_NOM",
)

# Every CSV line, the last included, ends with CR LF.
CSV_LINE_END = "\r\n"
EXPORT_HEADER = ",".join(EXPORT_COLUMNS)

# Commands a till understands; anything else is answered as unknown.
KNOWN_COMMANDS = ("status", "sync", "reconcile")

# Fixed state a till reports in a status reply while idle.
IDLE_STATE = "waiting"

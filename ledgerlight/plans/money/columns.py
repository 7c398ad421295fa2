"""Define the tables and columns that contain a filing's monetary amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlight.sources.tables import TableReader

# The money columns of each exported table, in the display order used by listings.
MONEY_COLUMNS = {
    "cvr_e530": ("pmnt_amount",),
    "debt": ("amt_incur", "amt_paid"),
    "expn": ("amount",),
    "f495p2": ("contribamt",),
    "latt": ("amount",),
    "lccm": ("amount",),
    "lexp": ("amount", "bene_amt"),
    "loan": tuple(f"loan_amt{number}" for number in range(1, 9)),
    "loth": ("amount",),
    "lpay": ("fees_amt", "reimb_amt", "advan_amt"),
    "rcpt": ("amount",),
    "s401": ("amount",),
    "s496": ("amount",),
    "s497": ("amount",),
    "s498": ("amt_rcvd", "amt_attrib"),
    "smry": ("amount_a", "amount_b", "amount_c"),
    "splt": ("elec_amount",),
}
# In shuffles, each money column is encoded as an integer ``source``: its index in this list.
AMOUNT_SOURCES = [
    (table, column) for table, columns in MONEY_COLUMNS.items() for column in columns
]


def get_money_tables(tables: TableReader) -> dict[str, DataFrame]:
    """Return the money tables that exist in the data directory, keyed by name."""
    return tables.by_name(*(name for name in MONEY_COLUMNS if name in tables))

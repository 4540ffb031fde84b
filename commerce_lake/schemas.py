"""Table definitions for the lake: names, schemas and keys.

Business columns are French: *achat* purchase, *montant* amount, *produit* product, *pays* country,
*nom* name, *inscription* sign-up, *vente* sale, *panier moyen* average order value, *nb* count.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame


class Partitioning(NamedTuple):
    """A source ``column`` and the SQL expression that derives the partition value from it."""

    column: str
    expression: str


def by_month(column: str) -> Partitioning:
    return Partitioning(column, f"left(string({column}), 7)")


def by_week(column: str) -> Partitioning:
    return Partitioning(column, f"trunc(date({column}), 'week')")


def by_range(column: str) -> Partitioning:
    """Assign ranges of 65,536 ids round-robin to 1,024 partitions, to co-locate recent ids."""
    return Partitioning(column, f"shiftright({column}, 16) & 1023")


def by_label(column: str) -> Partitioning:
    """Partition by a sanitized prefix of the value plus its hash.

    The raw value may be too long for a directory name, or empty and therefore read back as null.
    """
    prefix = f"left(regexp_replace({column}, '[^A-Za-z0-9]+', '_'), 24)"
    return Partitioning(column, f"{prefix} || '~' || md5({column})")


@dataclass(frozen=True)
class Table:
    """A table definition. ``fields`` maps each column to its SQL type, in column order.

    Incrementally loaded tables can be partitioned, and kept sorted for downstream reads.
    """

    name: str
    fields: dict[str, str]
    key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    sorted_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.fields.items())

    def one_of(self, *columns: str) -> str | None:
        """Return the first of ``columns`` present in the schema, or ``None``."""
        return next((column for column in columns if column in self.fields), None)

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select and cast the columns of ``df`` to match the schema, then add ``extra_columns``."""
        casts = [
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in self.fields.items()
        ]
        return df.selectExpr(*casts, *extra_columns)


# Inputs

CLIENT_FIELDS = {
    "id_client": "bigint",
    "nom": "string",
    "email": "string",
    "date_inscription": "string",
    "pays": "string",
}
PURCHASE_FIELDS = {
    "id_achat": "bigint",
    "id_client": "bigint",
    "date_achat": "string",
    "montant": "string",
    "produit": "string",
}
DATASETS = {"clients": CLIENT_FIELDS, "achats": PURCHASE_FIELDS}

FEED_METADATA_FIELDS = {"received_at": "timestamp_ntz", "feed_id": "bigint"}
FEED_ORDER = list(FEED_METADATA_FIELDS)

RAW_CLIENTS = Table("raw_clients", {"line_no": "bigint"} | CLIENT_FIELDS)
RAW_PURCHASES = Table("raw_achats", {"line_no": "bigint"} | PURCHASE_FIELDS)
CLIENT_FEED = Table("feed_clients", FEED_METADATA_FIELDS | CLIENT_FIELDS)
PURCHASE_FEED = Table("feed_achats", FEED_METADATA_FIELDS | PURCHASE_FIELDS)
SOURCE_LINES = Table(
    "source_lines",
    {
        "line_no": "bigint",
        "dataset": "string",
        "file_no": "bigint",
        "line_text": "string",
    },
)
API_REQUESTS = Table(
    "api_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp_ntz",
        "route": "string",
        "id_client": "bigint",
        "page": "int",
        "page_size": "int",
        "pays": "string",
        "sort_by": "string",
        "sort_order": "string",
        "top_n": "int",
    },
)
ERASURE_REQUESTS = Table(
    "erasure_requests",
    {"erasure_id": "bigint", "requested_at": "timestamp_ntz", "id_client": "bigint"},
)

# Bronze: CSV fields as strings, with each row's position in its source file and in the full export

FILE_POSITION = {"source_file": "string", "row_no": "bigint", "line_no": "bigint"}
BRONZE = {
    dataset: Table(dataset, FILE_POSITION | dict.fromkeys(fields, "string"))
    for dataset, fields in DATASETS.items()
}

# Silver

CLIENTS = Table(
    "clients",
    {
        "id_client": "bigint",
        "nom": "string",
        "email": "string",
        "date_inscription": "timestamp_ntz",
        "pays": "string",
        "is_email_valid": "boolean",
        "processed_at": "timestamp_ntz",
    },
    key=("id_client",),
)
PURCHASES = Table(
    "achats",
    {
        "id_achat": "bigint",
        "id_client": "bigint",
        "date_achat": "timestamp_ntz",
        "montant": "double",
        "produit": "string",
        "annee_achat": "int",
        "mois_achat": "int",
        "jour_achat": "int",
        "jour_semaine": "string",
        "processed_at": "timestamp_ntz",
    },
    key=("id_achat",),
)

# Gold

CLIENT_SUMMARY = Table(
    "client_summary",
    CLIENTS.fields
    | {
        "nb_achats": "bigint",
        "montant_total": "double",
        "montant_moyen": "double",
        "montant_min": "double",
        "montant_max": "double",
        "premier_achat": "timestamp_ntz",
        "dernier_achat": "timestamp_ntz",
        "produit_favori": "string",
        "jours_depuis_inscription": "bigint",
        "valeur_client": "double",
    },
    key=("id_client",),
)
PRODUCT_ANALYTICS = Table(
    "product_analytics",
    {
        "produit": "string",
        "nb_ventes": "bigint",
        "revenu_total": "double",
        "prix_moyen": "double",
        "prix_min": "double",
        "prix_max": "double",
        "nb_clients_uniques": "bigint",
        "premiere_vente": "timestamp_ntz",
        "derniere_vente": "timestamp_ntz",
        "part_marche_pct": "double",
        "processed_at": "timestamp_ntz",
    },
    key=("produit",),
)
MONTHLY_SALES = Table(
    "monthly_sales",
    {
        "annee_mois": "string",
        "nb_ventes": "bigint",
        "revenu_total": "double",
        "panier_moyen": "double",
        "nb_clients_uniques": "bigint",
        "top_produit": "string",
        "processed_at": "timestamp_ntz",
    },
    key=("annee_mois",),
)
COUNTRY_ANALYTICS = Table(
    "country_analytics",
    {
        "pays": "string",
        "nb_achats": "bigint",
        "revenu_total": "double",
        "panier_moyen": "double",
        "nb_clients_actifs": "bigint",
        "nb_clients_total": "bigint",
        "revenu_par_client": "double",
        "taux_conversion_pct": "double",
        "processed_at": "timestamp_ntz",
    },
    key=("pays",),
)
MARTS = (CLIENT_SUMMARY, PRODUCT_ANALYTICS, MONTHLY_SALES, COUNTRY_ANALYTICS)

"""Entry jobs of the two stars: conform, write and count every table.

Each table is written as zstd Parquet under the shared folder, replacing the
previous copy whole, and counted from what was read back. The writes are
deterministic, so a build stopped midway and rerun leaves the same tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from grainwise.functions.dates import calendar_dim, fiscal_calendar_dim
from grainwise.operators.masking import PATIENT_MASKS
from grainwise.plans.claims import CALENDAR_END, CALENDAR_START, load_claims
from grainwise.plans.retail import SALES_AS_OF, load_retail, price_orders
from grainwise.session import version_path, work_path
from grainwise.sources.schemas import DECLARED
from grainwise.sources.stored import publish_stored
from grainwise.sources.tables import conform_schema, publish_view, row_count_audit, save_table

# Calendar span of the retail star.
RETAIL_CALENDAR_START = "2023-01-01"


def retail_tables_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write accounts, products, reps, tickets, the calendar and the priced sales fact."""
    t = load_retail(spark, base_dir)
    written = publish_stored(
        spark,
        base_dir,
        "retail",
        {
            "accounts": conform_schema(t.accounts, DECLARED["accounts"]),
            "products": conform_schema(t.products, DECLARED["products"]),
            "reps": conform_schema(t.reps, DECLARED["reps"]),
            "support_tickets": conform_schema(t.tickets, DECLARED["support_tickets"]),
            "calendar": calendar_dim(spark, RETAIL_CALENDAR_START, SALES_AS_OF),
            "sales_fact": price_orders(t.orders, t.products, SALES_AS_OF),
        },
    )
    for name, df in written.items():
        publish_view(df, f"retail_{name}")
    return row_count_audit(written)


# Catalog database of the claims star, and the join key its two largest
# tables are bucketed on.
CLAIMS_DATABASE = "claims_star"
CLAIMS_BUCKET_KEY = ("patient_id",)


def claims_tables_build(
    spark: SparkSession,
    base_dir: str,
    database: str = CLAIMS_DATABASE,
    buckets: int | None = None,
) -> DataFrame:
    """Write claims, patients, providers, procedures, facilities and the fiscal calendar.

    Tables are external catalog tables in ``database`` with their files under
    the shared folder. Claims and patients are bucketed alike on
    ``patient_id`` if ``buckets`` is given, so a claims-to-patients join read
    from the catalog shuffles neither side. Each bucket is then one file, so
    choose a count that fits the size of the claims; without it, files follow
    the size of the data alone.
    Patients are stored unmasked. The published ``claims_patients`` view
    binds the masks for readers outside the exempt group; the exempt group
    reads the stored table.
    """
    t = load_claims(spark, base_dir)
    root = version_path(spark, base_dir, "claims")
    location = work_path(spark, "claims", "_database")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    tables = {
        "claims": conform_schema(t.claims, DECLARED["claims"]),
        "patients": conform_schema(t.patients, DECLARED["patients"]),
        "providers": conform_schema(t.providers, DECLARED["providers"]),
        "procedures": conform_schema(t.procedures, DECLARED["procedures"]),
        "facilities": conform_schema(t.facilities, DECLARED["facilities"]),
        "calendar": fiscal_calendar_dim(spark, CALENDAR_START, CALENDAR_END),
    }
    bucketed = {"claims", "patients"} if buckets else set()

    def write(name: str) -> DataFrame:
        df = tables[name]
        if name in bucketed:
            df = df.repartition(buckets, *CLAIMS_BUCKET_KEY)
        return save_table(
            df,
            f"{database}.{name}",
            path=f"{root}/{name}",
            bucket_by=(buckets, CLAIMS_BUCKET_KEY) if name in bucketed else None,
        )

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        written = dict(zip(tables, pool.map(write, tables)))
    for name, df in written.items():
        view = PATIENT_MASKS.apply(df) if name == "patients" else df
        publish_view(view, f"claims_{name}")
    return row_count_audit(written)

"""Current financials per organisation and tax period, and the risk summary derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.filings.returns import FULL, has_status
from almoner.operators.ranking import latest_per_key

PERIOD_KEY = ("org_id", "tax_period")
AMENDMENT_ORDER = ("return_id", "filing_year", "object_id")
KEY_FIGURES = (
    "total_rev",
    "total_exp",
    "net_assets",
    "total_assets",
    "total_liabilities",
)
CURRENT_COLUMNS = (
    *PERIOD_KEY,
    *AMENDMENT_ORDER,
    "status",
    *KEY_FIGURES,
    "diversion_assets",
    "audit_req",
    "audit_done",
)


def get_current_returns(returns_df: DataFrame) -> DataFrame:
    """Return the latest amendment per organisation and tax period, dropping rows with a null tax period."""
    return latest_per_key(
        returns_df.select(*CURRENT_COLUMNS).dropna(subset=["tax_period"]),
        PERIOD_KEY,
        AMENDMENT_ORDER,
    )


def backfill_from_api(xml_df: DataFrame, api_df: DataFrame) -> DataFrame:
    """Return the key figures per organisation and period from the XML returns, backfilled from the API."""
    current_xml_df = get_current_returns(xml_df.filter(has_status(FULL))).alias("xml")
    first_listed = F.min(F.struct("list_position", "ein", *KEY_FIGURES)).alias("first")
    deduped_api_df = (
        api_df.dropna(subset=["tax_period"])
        .groupBy(*PERIOD_KEY)
        .agg(first_listed)
        .select(*PERIOD_KEY, "first.*")
    )
    source = (
        F.when(F.col("list_position").isNull(), "xml")
        .when(F.col("status").isNull(), "api")
        .otherwise("both")
    )
    return current_xml_df.join(
        deduped_api_df.alias("api"), list(PERIOD_KEY), "full"
    ).select(
        *PERIOD_KEY,
        source.alias("source"),
        *(F.coalesce(f"xml.{name}", f"api.{name}").alias(name) for name in KEY_FIGURES),
        (F.col("xml.total_rev") != F.col("api.total_rev")).alias("revenue_differs"),
    )


def build_risk_summary(current_df: DataFrame) -> DataFrame:
    """Return one row per organisation with its latest financials and the number of periods with each risk flag."""
    aggregations = {
        "periods": F.count("*"),
        "deficit_periods": F.count_if(F.col("total_exp") > F.col("total_rev")),
        "diversion_periods": F.count_if(F.col("diversion_assets") == "Yes"),
        "missed_audits": F.count_if(
            (F.col("audit_req") == "Yes") & (F.col("audit_done") == "No")
        ),
    }
    return latest_per_key(
        current_df.filter(has_status(FULL)), ["org_id"], ["tax_period"], aggregations
    ).select(
        "org_id",
        "periods",
        F.col("tax_period").alias("last_period"),
        "total_rev",
        "total_exp",
        "net_assets",
        "deficit_periods",
        "diversion_periods",
        "missed_audits",
    )

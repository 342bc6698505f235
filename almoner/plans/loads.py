"""Queries for each stage of the filing pipeline, from building the roster to loading filings."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from almoner.filings.current import (
    get_current_returns,
    build_risk_summary,
    backfill_from_api,
)
from almoner.filings.documents import (
    ArchiveStore,
    get_delivery_years,
    extract_object_id,
    resolve_documents,
    find_missing_returns,
)
from almoner.filings.listings import (
    with_archive_urls,
    extract_latest_archive_links,
    find_missing_archives,
)
from almoner.filings.roster import (
    get_applicant_tax_ids,
    compute_filing_coverage,
    get_latest_per_period,
    read_index_files,
)
from almoner.filings.service import (
    OK,
    PERIOD_KEYS,
    explode_recent_entries,
    get_merged_value,
)
from almoner.filings.staging import StagedReturns, stage_api_filings
from almoner.functions.dates import timestamp_ntz_literal
from almoner.jobs.archive_downloads import download_archives
from almoner.jobs.archive_ingest import MANIFEST, ingest_archives
from almoner.jobs.filing_loads import (
    API_FILINGS,
    FIRST_FILING_YEAR,
    XML_FILINGS,
    FilingInputs,
    get_current_filings_table,
    load_api_year,
    load_filings,
    load_xml_years,
    merge_amendments,
    report_failed_responses,
)
from almoner.session import materialize
from almoner.sinks.quarantine import filter_valid_rows
from almoner.sinks.warehouse import Warehouse
from almoner.sources.archives import summarize_archives
from almoner.sources.downloads import recorded_file_source
from almoner.sources.tables import read_inbox, read_table
from almoner.sources.web import recorded_response_source

FILING_YEAR = 2021
SINGLE_FILE_YEARS = (2017, 2018, 2019)
RUN_TIME = datetime(2024, 9, 30)
MID_2021 = datetime(2021, 7, 1)


def _match_filing_index(inputs: FilingInputs) -> DataFrame:
    return inputs.roster.match(inputs.table("filing_index"))


def _stage_filing_year(inputs: FilingInputs) -> StagedReturns:
    return StagedReturns.build(
        inputs.roster,
        inputs.index(FILING_YEAR),
        inputs.archives(),
        [FILING_YEAR],
        RUN_TIME,
    )


def _single_file_returns(inputs: FilingInputs) -> DataFrame:
    index_df = inputs.table("filing_index")
    return filter_valid_rows(
        StagedReturns.build(
            inputs.roster, index_df, inputs.files(), SINGLE_FILE_YEARS, RUN_TIME
        ).offered()
    )


def _archive_members(inputs: FilingInputs, with_text: bool = True) -> DataFrame:
    monitored_df = inputs.roster.monitored(inputs.index(FILING_YEAR))
    return inputs.archives().members(
        monitored_df, get_delivery_years([FILING_YEAR]), with_text
    )


def build_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the organizations that applied for a grant, with tax IDs normalized to nine digits."""
    return FilingInputs(spark, data_dir).roster.rows


def invalid_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applicants excluded from monitoring by a malformed tax ID, along with the raw value."""
    tables = (
        read_table(spark, data_dir, name) for name in ("organizations", "applications")
    )
    return get_applicant_tax_ids(*tables).select("org_id", "invalid_ein").dropna()


def read_index_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the index files from the inbox, keeping identifiers as strings."""
    return read_index_files(spark, read_inbox(spark, data_dir, "index"))


def match_index_to_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the filing index to the roster on tax ID, repeating a row for each organization that shares the ID."""
    return _match_filing_index(FilingInputs(spark, data_dir))


def latest_filing_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to the latest return per filing year, organization and tax period."""
    return get_latest_per_period(match_index_to_roster(spark, data_dir))


def roster_filing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize filings per monitored organization and year to identify non-filers."""
    inputs = FilingInputs(spark, data_dir)
    return compute_filing_coverage(
        inputs.roster,
        inputs.table("filing_index"),
        range(FIRST_FILING_YEAR, FILING_YEAR + 1),
    )


def extract_archive_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the filing archive links from the saved download pages."""
    return extract_latest_archive_links(read_table(spark, data_dir, "web_responses"))


def pending_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published archives that are not stored yet, for incremental download."""
    return find_missing_archives(
        extract_archive_links(spark, data_dir),
        read_table(spark, data_dir, "filing_archives"),
    )


def download_published_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a store as of mid-2021, download the year's published archives into it, and return each one's status."""
    archives = with_archive_urls(read_table(spark, data_dir, "filing_archives"))
    warehouse = Warehouse.scratch(spark)
    seed_links = archives.filter(
        F.col("landed_at") < timestamp_ntz_literal(MID_2021)
    ).withColumnRenamed("url", "href")
    download_archives(
        warehouse, seed_links, recorded_file_source(archives), None, MID_2021
    )
    links = extract_archive_links(spark, data_dir)
    years = get_delivery_years([FILING_YEAR])
    return download_archives(
        warehouse, links, recorded_file_source(archives), years, RUN_TIME
    ).archives.drop("error")


def extract_wanted_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every archived copy of the filing year's monitored documents without decompressing other members."""
    members = materialize(_archive_members(FilingInputs(spark, data_dir)))
    warehouse = Warehouse.scratch(spark)
    warehouse.report(summarize_archives(members), "archive_members")
    unreadable_df = members.filter(F.col("error").isNotNull())
    warehouse.report(
        unreadable_df.select("archive_name", "member_name", "error"),
        "unreadable_members",
    )
    return members.filter(F.col("text").isNotNull()).select(
        "archive_name",
        extract_object_id(F.col("member_name")).alias("object_id"),
        "size_bytes",
        F.col("text").alias("xml_text"),
    )


def count_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each candidate archive for the filing year is readable and how many of its members are needed."""
    return summarize_archives(
        _archive_members(FilingInputs(spark, data_dir), with_text=False)
    )


def resolve_filing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each monitored return to its source archive, falling back to the previous year's archives."""
    inputs = FilingInputs(spark, data_dir)
    resolved_df = resolve_documents(
        _match_filing_index(inputs), inputs.archives(), FILING_YEAR
    )
    return resolved_df.withColumnRenamed("source", "archive_name")


def missing_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monitored returns of all years with no available document and export them as CSV partitioned by year."""
    inputs = FilingInputs(spark, data_dir)
    matched_df = _match_filing_index(inputs).filter(
        F.col("filing_year") >= FIRST_FILING_YEAR
    )
    expected_df = matched_df.select(
        "filing_year", "org_id", "ein", "return_id", "tax_period", "object_id"
    )
    missing_df = materialize(
        find_missing_returns(expected_df, [inputs.files(), inputs.archives()])
    )
    Warehouse.scratch(spark).export(
        missing_df, "missing_filings", partition_by=["filing_year"]
    )
    return missing_df


def load_xml_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one year of zipped XML returns for the monitored organizations and return the stored table."""
    inputs = FilingInputs(spark, data_dir)
    return load_filings(
        Warehouse.scratch(spark), "xml", FILING_YEAR, inputs, RUN_TIME
    ).drop("filing_year")


def reload_filing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two years from the archives available in mid-2021, then refresh the later year twice from all archives."""
    inputs = FilingInputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    index_df = inputs.table("filing_index")
    archives = inputs.table("filing_archives")
    years_by_run_time = {
        MID_2021: [FILING_YEAR - 1, FILING_YEAR],
        RUN_TIME: [FILING_YEAR],
        RUN_TIME + timedelta(1): [FILING_YEAR],
    }
    for run_time, years in years_by_run_time.items():
        archive_store = ArchiveStore(
            archives.filter(F.col("landed_at") < timestamp_ntz_literal(run_time))
        )
        load_xml_years(
            warehouse,
            inputs.roster,
            index_df,
            archive_store,
            years,
            run_time,
            refresh=True,
        )
    return warehouse.table(XML_FILINGS).read()


def reconcile_filing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows retained and dropped at each stage of the XML load."""
    return _stage_filing_year(FilingInputs(spark, data_dir)).counts()


def unloaded_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched index rows excluded from the XML load, with the reason and the offending sections or column."""
    return _stage_filing_year(FilingInputs(spark, data_dir)).unloaded()


def backfill_xml_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill three years of individual XML files in two runs; the second skips the two years already loaded."""
    inputs = FilingInputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    index_df = inputs.table("filing_index")
    file_store = inputs.files()
    for years in (SINGLE_FILE_YEARS[:-1], SINGLE_FILE_YEARS):
        load_xml_years(warehouse, inputs.roster, index_df, file_store, years, RUN_TIME)
    return warehouse.table(XML_FILINGS).read()


def ingest_new_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest after three incremental ingests: as of mid-2021, with all archives, and a no-op rerun."""
    archives = read_table(spark, data_dir, "filing_archives")
    warehouse = Warehouse.scratch(spark)
    for batch_df in (
        archives.filter(F.col("landed_at") < timestamp_ntz_literal(MID_2021)),
        archives,
        archives,
    ):
        ingest_archives(warehouse, batch_df)
    manifest = warehouse.table(MANIFEST).read()
    return manifest.select(
        "archive_name", "filing_year", "run_no", "readable", "documents", "xml_bytes"
    )


def upsert_amended_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each single-file year in turn into a table of the current return per organization and tax period."""
    returns = _single_file_returns(FilingInputs(spark, data_dir))
    warehouse = Warehouse.scratch(spark)
    for year in SINGLE_FILE_YEARS:
        merge_amendments(warehouse, returns, year)
    return get_current_filings_table(warehouse).read()


def organization_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each organization's latest financials and risk flags from its current returns in the single-file years."""
    return build_risk_summary(
        get_current_returns(_single_file_returns(FilingInputs(spark, data_dir)))
    )


def fetch_api_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call the JSON API once per monitored tax ID and return the outcome of each request."""
    filing_count = (
        F.when(F.col("outcome") == OK, F.array_size("entries"))
        .otherwise(0)
        .alias("filings")
    )
    documents = FilingInputs(spark, data_dir).service_documents()
    outcomes = materialize(
        documents.select("ein", "http_status", "outcome", filing_count)
    )
    report_failed_responses(Warehouse.scratch(spark), outcomes, FILING_YEAR)
    return outcomes


def recent_api_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organization's API filings up to the first non-recent entry, merged with its organization-level fields."""
    inputs = FilingInputs(spark, data_dir)
    field_types = {"name": StringType(), **PERIOD_KEYS, "updated": StringType()}
    filings = explode_recent_entries(inputs.service_documents(), FILING_YEAR).select(
        "ein",
        "list_position",
        *(
            get_merged_value(key, data_type).alias(key)
            for key, data_type in field_types.items()
        )
    )
    return inputs.roster.match(filings).select("org_id", *filings.columns)


def load_api_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load recent API filings of three form types into a common schema and return the stored table."""
    return load_filings(
        Warehouse.scratch(spark),
        "api",
        FILING_YEAR,
        FilingInputs(spark, data_dir),
        RUN_TIME,
    )


def catch_up_api_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the API load three times against the responses recorded by each run time, retrying only failed requests."""
    inputs = FilingInputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    responses = inputs.table("web_responses")
    for run_time in (datetime(2023, 1, 1), datetime(2023, 1, 16), RUN_TIME):
        inputs.service = recorded_response_source(
            responses.filter(F.col("fetched_at") < timestamp_ntz_literal(run_time))
        )
        load_api_year(warehouse, inputs, FILING_YEAR, run_time)
    return warehouse.table(API_FILINGS).read()


def supplement_filings_from_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year's key figures from XML, backfilling missing values from the API and flagging mismatches."""
    inputs = FilingInputs(spark, data_dir)
    api_df = stage_api_filings(
        inputs.roster,
        inputs.service_documents(),
        inputs.layout(),
        FILING_YEAR,
        RUN_TIME,
    )
    return backfill_from_api(
        filter_valid_rows(_stage_filing_year(inputs).offered()),
        filter_valid_rows(materialize(api_df)),
    )

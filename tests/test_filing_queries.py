"""Compare the XML, ZIP, CSV and HTML queries with row-by-row reference implementations."""

import csv
import io
import math
import re
from collections import Counter, defaultdict
from datetime import datetime
from html.parser import HTMLParser

from almoner.filings import fields
from almoner.filings.current import CURRENT_COLUMNS, KEY_FIGURES
from almoner.filings.roster import INDEX_TYPES
from almoner.plans import loads, loads_sql, returns
from tests import plain_filings as plain
from tests.support import (
    assert_same_rows,
    select_fields,
    collect_records,
    run_sql,
    read_table_records,
)

FILE_COLUMNS = ("file_path", "object_id")
FINANCIAL_COLUMNS = ("total_rev", "total_exp", "net_assets")
SINGLE_FILE_YEARS = (2017, 2018, 2019)


def get_full_returns(data_dir):
    return plain.filter_by_status(plain.parse_single_files(data_dir), "full")


def get_usable_returns(data_dir):
    return plain.filter_by_status(
        plain.parse_single_files(data_dir), "full", "header_only"
    )


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def test_parse_status(spark, data_dir):
    expected = select_fields(
        plain.parse_single_files(data_dir),
        *FILE_COLUMNS,
        "status",
        "form",
        "failed_sections",
    )
    assert_same_rows(returns.filing_parse_status(spark, data_dir), expected)


def test_headers(spark, data_dir):
    assert_same_rows(
        returns.filing_headers(spark, data_dir),
        select_fields(get_usable_returns(data_dir), *FILE_COLUMNS, *plain.HEADER_NAMES),
    )


def test_financials(spark, data_dir):
    assert_same_rows(
        returns.filing_financials(spark, data_dir),
        select_fields(
            get_full_returns(data_dir), *FILE_COLUMNS, "form", *plain.AMOUNT_NAMES
        ),
    )


def test_every_mapped_path_occurs_in_the_returns(data_dir):
    for field in (
        fields.FINANCIAL_FIELDS + fields.GOVERNANCE_FIELDS + fields.AUDIT_FIELDS
    ):
        assert {
            row["form"]
            for row in get_full_returns(data_dir)
            if row[field.name] is not None
        } == set(field.path), field.name
    officers = [
        officer for row in get_usable_returns(data_dir) for officer in row["officers"]
    ]
    assert all(
        any(officer[name] is not None for officer in officers)
        for name in fields.COMPENSATION_KEYS
    )


def test_governance(spark, data_dir):
    assert_same_rows(
        returns.filing_governance(spark, data_dir),
        select_fields(
            get_full_returns(data_dir), *FILE_COLUMNS, "form", *plain.CHECKBOX_NAMES
        ),
    )


def test_officers(spark, data_dir):
    expected = [
        select_fields([row], *FILE_COLUMNS)[0] | officer
        for row in get_usable_returns(data_dir)
        for officer in row["officers"]
    ]
    assert_same_rows(returns.officer_compensation(spark, data_dir), expected)


def test_flattened_officers(spark, data_dir):
    expected = []
    for row in get_usable_returns(data_dir):
        for officer in row["officers"]:
            flat_row = (
                select_fields(
                    [row],
                    *FILE_COLUMNS,
                    *plain.HEADER_NAMES,
                    *fields.get_field_names(fields.BALANCE_SHEET_FIELDS),
                )[0]
                | officer
            )
            totals = [
                total
                for total in (officer["total_org"], officer["total_rel"])
                if total is not None
            ]
            flat_row["officer_name"], flat_row["org_name"] = flat_row.pop(
                "person"
            ), flat_row.pop("name")
            expected.append(
                flat_row
                | {"total_pay": plain.number(str(sum(totals))) if totals else None}
            )
    assert_same_rows(returns.flatten_officer_rows(spark, data_dir), expected)


def test_mapped_fields(spark, data_dir):
    mappings = [
        mapping
        for mapping in read_table_records(data_dir, "config_sheets")
        if mapping["sheet"] == "xml_extra"
    ]
    expected = [
        {
            "file_path": row["file_path"],
            "field_name": mapping["field_name"],
            "value": value,
        }
        for row in get_usable_returns(data_dir)
        if row["form"] or row["root"].find("IRS990PF") is not None
        for mapping in mappings
        if (
            value := plain.text_at(
                row["root"], mapping[f"columns{row['form'] or '990PF'}".lower()]
            )
        )
    ]
    assert_same_rows(returns.extract_mapped_fields(spark, data_dir), expected)


def test_rebuilt_index(spark, data_dir):
    expected = select_fields(
        plain.parse_single_files(data_dir), "filing_year", "ein", "object_id", "name"
    )
    assert_same_rows(returns.rebuild_filing_index(spark, data_dir), expected)


def test_field_profile(spark, data_dir):
    expected = []
    for (form,), rows in group_rows(get_full_returns(data_dir), "form").items():
        for name in plain.AMOUNT_NAMES:
            values = [row[name] for row in rows if row[name] is not None]
            null_count = len(rows) - len(values)
            counts = {
                "filings": len(rows),
                "missing": null_count,
                "missing_share": null_count / len(rows),
            }
            min_max = {
                "min_value": min(values, default=None),
                "max_value": max(values, default=None),
            }
            expected.append({"form": form, "field_name": name} | counts | min_max)
    assert_same_rows(returns.filing_field_profile(spark, data_dir), expected)


def test_top_revenues(spark, data_dir):
    rows_with_revenue = [
        row for row in get_full_returns(data_dir) if row["total_rev"] is not None
    ]
    ranked = sorted(
        select_fields(
            rows_with_revenue, "form", *FILE_COLUMNS, "name", *FINANCIAL_COLUMNS
        ),
        key=lambda row: (-row["total_rev"], row["file_path"]),
    )
    expected = [
        row | {"place": rank}
        for rows in group_rows(ranked, "form").values()
        for rank, row in enumerate(rows[:20], 1)
    ]
    assert_same_rows(returns.top_filings_by_revenue(spark, data_dir), expected)


def test_revenue_quartiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = group_rows(
        (
            row
            for row in get_full_returns(data_dir)
            if None not in (row["total_rev"], row["tax_year"])
        ),
        "form",
        "tax_year",
    )
    estimates = collect_records(returns.approximate_revenue_quartiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for estimate in estimates:
        values = [
            row["total_rev"] for row in groups[estimate["form"], estimate["tax_year"]]
        ]
        assert estimate["filings"] == len(values)
        for probability, quartile in (
            (0.25, estimate["q1"]),
            (0.5, estimate["q2"]),
            (0.75, estimate["q3"]),
        ):
            assert quartile in values
            assert sum(value < quartile for value in values) <= math.ceil(
                (probability + 0.01) * len(values)
            )
            assert sum(value > quartile for value in values) <= math.ceil(
                (1.01 - probability) * len(values)
            )


def test_filer_counts_are_within_five_percent(spark, data_dir):
    groups = group_rows(
        read_table_records(data_dir, "filing_index"), "filing_year", "return_type"
    )
    estimates = collect_records(returns.approximate_filer_counts(spark, data_dir))
    assert len(estimates) == len(groups)
    for estimate in estimates:
        rows = groups[estimate["filing_year"], estimate["return_type"]]
        assert estimate["index_rows"] == len(rows)
        for metric, column in (("filers", "ein"), ("documents", "object_id")):
            exact_count = len({row[column] for row in rows} - {None})
            assert abs(estimate[metric] - exact_count) <= max(2, 0.05 * exact_count)


def test_index_files(spark, data_dir):
    expected = []
    for file in read_table_records(data_dir, "inbox_files"):
        if file["file_path"].startswith("index/"):
            for line in list(
                csv.reader(io.StringIO(file["file_bytes"].decode("latin-1")))
            )[1:]:
                row = {name: value or None for name, value in zip(INDEX_TYPES, line)}
                numeric_fields = {
                    name: plain.number(row[name])
                    for name in ("return_id", "tax_period")
                }
                expected.append({"file_path": file["file_path"]} | row | numeric_fields)
    assert_same_rows(loads.read_index_csv(spark, data_dir), expected)


def reference_links(data_dir):
    class ArchiveLinkParser(HTMLParser):
        def handle_starttag(self, tag, attributes):
            href = dict(attributes).get("href") or ""
            if tag == "a" and re.fullmatch(
                r"https://files\.filings\.example/xml/\d{4}/.*zip", href
            ):
                hrefs.append(href)

    responses = sorted(
        read_table_records(data_dir, "web_responses"), key=lambda row: row["fetched_at"]
    )
    for url, page in {
        row["url"]: row for row in responses if "/downloads" in row["url"]
    }.items():
        hrefs = []
        if page["http_status"] == 200:
            ArchiveLinkParser().feed(page["body"] or "")
        for n, href in enumerate(hrefs):
            segments = href.split("/")
            yield {
                "page_url": url,
                "link_no": n,
                "href": href,
                "filing_year": int(segments[4]),
                "archive_name": segments[-1],
            }


def test_archive_links(spark, data_dir):
    assert_same_rows(
        loads.extract_archive_links(spark, data_dir), list(reference_links(data_dir))
    )


def test_pending_archives(spark, data_dir):
    downloaded_names = {archive["archive_name"] for archive in plain.archives(data_dir)}
    links = sorted(reference_links(data_dir), key=lambda link: link["href"])
    expected = [
        select_fields(archive_links, "archive_name", "href", "filing_year")[0]
        | {"links": len(archive_links)}
        for (name,), archive_links in group_rows(links, "archive_name").items()
        if name not in downloaded_names
    ]
    assert_same_rows(loads.pending_archives(spark, data_dir), expected)


def wanted_members(data_dir):
    wanted_ids = {
        row["object_id"] for row in plain.get_matched_index_rows(data_dir, [2021])
    }
    return [
        {
            "archive_name": archive["archive_name"],
            "object_id": object_id,
            "size_bytes": len(content),
            "xml_text": content.decode(),
        }
        for archive in plain.archives(data_dir)
        for object_id, content in (archive["documents"] or {}).items()
        if object_id in wanted_ids
    ]


def test_wanted_members(spark, data_dir):
    assert_same_rows(
        loads.extract_wanted_members(spark, data_dir), wanted_members(data_dir)
    )


def test_archive_member_counts(spark, data_dir):
    members_by_archive = group_rows(wanted_members(data_dir), "archive_name")
    expected = []
    for archive in plain.archives(data_dir):
        sizes = [
            member["size_bytes"]
            for member in members_by_archive[archive["archive_name"],]
        ]
        archive_stats = {
            "readable": archive["documents"] is not None,
            "members": len(archive["names"]),
            "unreadable_members": 0,
        }
        extraction_stats = {
            "wanted_members": len(sizes),
            "documents": len(sizes),
            "xml_bytes": sum(sizes),
        }
        expected.append(
            select_fields([archive], "archive_name", "filing_year")[0]
            | archive_stats
            | extraction_stats
        )
    assert_same_rows(loads.count_archive_members(spark, data_dir), expected)


def test_resolved_documents(spark, data_dir):
    copies = plain.select_archived_copies(data_dir)
    locations = {
        row["object_id"]: plain.find(copies, row)
        for row in plain.get_matched_index_rows(data_dir, [2021])
        if row["object_id"]
    }
    expected = [
        {"object_id": object_id, "found_in": location[0], "archive_name": location[1]}
        for object_id, location in locations.items()
    ]
    assert_same_rows(loads.resolve_filing_documents(spark, data_dir), expected)


def test_missing_filings(spark, data_dir):
    copies = plain.select_single_file_copies(data_dir) | plain.select_archived_copies(
        data_dir
    )
    available_ids = {object_id for _, object_id in copies}
    missing_rows = [
        row
        for row in plain.get_matched_index_rows(data_dir, range(2017, 2100))
        if plain.find(copies, row)[0] == "missing"
    ]
    projected_rows = select_fields(
        missing_rows,
        "filing_year",
        "org_id",
        "ein",
        "return_id",
        "tax_period",
        "object_id",
    )
    assert_same_rows(
        loads.missing_filings(spark, data_dir),
        [
            row | {"held_other_year": row["object_id"] in available_ids}
            for row in projected_rows
        ],
    )


def test_xml_load(spark, data_dir):
    loaded_rows = plain.get_loaded_rows(
        data_dir, plain.select_archived_copies(data_dir), [2021]
    )
    expected = select_fields(
        loaded_rows, *(name for name in loaded_rows[0] if name != "filing_year")
    )
    assert_same_rows(loads.load_xml_filings(spark, data_dir), expected)


def test_reconciliation_accounts_for_every_matched_row(spark, data_dir):
    copies = plain.select_archived_copies(data_dir)
    locations = [
        plain.find(copies, row)
        for row in plain.get_matched_index_rows(data_dir, [2021])
    ]
    status_counts = Counter(
        "missing" if text is None else plain.parse_return(text)["status"]
        for _, _, text in locations
    )
    loaded_count = len(plain.get_loaded_rows(data_dir, copies, [2021]))
    applicant_ids = {
        row["org_id"] for row in read_table_records(data_dir, "applications")
    }
    applicant_eins = {
        (row["id"].strip(" "), row["ein"])
        for row in read_table_records(data_dir, "organizations")
        if row["id"] in applicant_ids
    }
    assert dict(loads.reconcile_filing_load(spark, data_dir).collect()) == {
        "roster": run_sql(data_dir, loads_sql.MONITORED_ORGS).num_rows,
        "bad_ein": sum(
            ein is not None and not (ein.isdigit() and int(ein))
            for _, ein in applicant_eins
        ),
        "matched": len(locations),
        "previous_year": sum(found_in == "previous" for found_in, _, _ in locations),
        **{
            status: status_counts[status]
            for status in ("missing", "rejected", "unsupported", "header_only", "full")
        },
        "oversize": len(locations)
        - status_counts["missing"]
        - status_counts["rejected"]
        - loaded_count,
        "loaded": loaded_count,
    }


def test_every_matched_row_is_loaded_or_has_a_skip_reason(spark, data_dir):
    key_columns = ("org_id", "return_id", "object_id")
    unloaded_rows = collect_records(loads.unloaded_filings(spark, data_dir))
    loaded_rows = plain.get_loaded_rows(
        data_dir, plain.select_archived_copies(data_dir), [2021]
    )
    assert_same_rows(
        select_fields(unloaded_rows + loaded_rows, *key_columns),
        select_fields(plain.get_matched_index_rows(data_dir, [2021]), *key_columns),
    )
    assert all(
        (row["reason"] == "missing")
        == (row["source"] is None)
        == (row["detail"] is None)
        for row in unloaded_rows
    )


def get_backfilled_rows(data_dir):
    return plain.get_loaded_rows(
        data_dir, plain.select_single_file_copies(data_dir), SINGLE_FILE_YEARS
    )


def test_backfill(spark, data_dir):
    assert_same_rows(
        loads.backfill_xml_filings(spark, data_dir), get_backfilled_rows(data_dir)
    )


def test_archive_manifest(spark, data_dir):
    expected = [
        {
            "archive_name": archive["archive_name"],
            "filing_year": archive["filing_year"],
            "run_no": 1 if archive["landed_at"] < datetime(2021, 7, 1) else 2,
            "readable": archive["documents"] is not None,
            "documents": len(archive["documents"] or {}),
            "xml_bytes": sum(map(len, (archive["documents"] or {}).values())),
        }
        for archive in plain.archives(data_dir)
    ]
    assert_same_rows(loads.ingest_new_archives(spark, data_dir), expected)


def test_upsert_amended_filings(spark, data_dir):
    expected = select_fields(
        plain.get_latest_amendments(get_backfilled_rows(data_dir)).values(),
        *CURRENT_COLUMNS,
    )
    assert_same_rows(loads.upsert_amended_filings(spark, data_dir), expected)


def test_risk_summary(spark, data_dir):
    expected = []
    for rows in group_rows(
        plain.filter_by_status(
            plain.get_latest_amendments(get_backfilled_rows(data_dir)).values(), "full"
        ),
        "org_id",
    ).values():
        latest = max(rows, key=lambda row: row["tax_period"])
        rows_with_totals = [
            row for row in rows if None not in (row["total_rev"], row["total_exp"])
        ]
        counts = {
            "periods": len(rows),
            "deficit_periods": sum(
                row["total_exp"] > row["total_rev"] for row in rows_with_totals
            ),
            "diversion_periods": sum(row["diversion_assets"] == "Yes" for row in rows),
            "missed_audits": sum(
                (row["audit_req"], row["audit_done"]) == ("Yes", "No") for row in rows
            ),
        }
        expected.append(
            select_fields([latest], "org_id", *FINANCIAL_COLUMNS)[0]
            | {"last_period": latest["tax_period"]}
            | counts
        )
    assert_same_rows(loads.organization_risk_summary(spark, data_dir), expected)


def test_supplement_filings_from_api(spark, data_dir):
    xml_by_key = plain.get_latest_amendments(
        plain.filter_by_status(
            plain.get_loaded_rows(
                data_dir, plain.select_archived_copies(data_dir), [2021]
            ),
            "full",
        )
    )
    api_rows = run_sql(
        data_dir,
        f"FROM ({loads_sql.LOADED_API_FILINGS}) ORDER BY list_position DESC, ein DESC",
    ).to_pylist()
    api_by_key = {
        (row["org_id"], row["tax_period"]): row
        for row in api_rows
        if row["tax_period"] is not None
    }
    expected = []
    for key in xml_by_key.keys() | api_by_key.keys():
        source_rows = [
            source[key] for source in (xml_by_key, api_by_key) if key in source
        ]
        non_null_values = {
            name: [row[name] for row in source_rows if row[name] is not None]
            for name in KEY_FIGURES
        }
        expected.append(
            {
                "org_id": key[0],
                "tax_period": key[1],
                "source": (
                    "both" if source_rows[1:] else "xml" if key in xml_by_key else "api"
                ),
            }
            | {
                name: next(iter(values), None)
                for name, values in non_null_values.items()
            }
            | {
                "revenue_differs": (
                    len(set(non_null_values["total_rev"])) == 2
                    if non_null_values["total_rev"][1:]
                    else None
                )
            }
        )
    assert_same_rows(loads.supplement_filings_from_api(spark, data_dir), expected)

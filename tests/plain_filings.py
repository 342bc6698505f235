"""Row-by-row reference implementation of the filing jobs in plain Python, used to verify the Spark versions."""

import io
import re
import zipfile
from datetime import date, datetime
from functools import cache
from xml.etree import ElementTree

from almoner.filings import fields
from almoner.plans import loads_sql
from tests.support import run_sql, read_table_records

HEADER_NAMES = ("ein", "name", "state", "city", "tax_year", "fiscal_year", "dba")
AMOUNT_NAMES = fields.get_field_names(fields.FINANCIAL_FIELDS)
CHECKBOX_NAMES = fields.get_field_names(fields.GOVERNANCE_FIELDS + fields.AUDIT_FIELDS)
SECTIONS = {
    "990": ("part_i", "part_vi", "part_ix", "part_x", "part_xii"),
    "990EZ": ("ez_part_i", "ez_part_ii"),
}


def text_at(node, path):
    element = node.find(path) if path else None
    return None if element is None else "".join(element.itertext()).strip() or None


def number(text):
    return (
        int(text)
        if text and re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def titled(text):
    return text and text.title()


def parse_year(text):
    try:
        return (
            date.fromisoformat(text).year
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text or "")
            else None
        )
    except ValueError:
        return None


def nulls_first_key(*values):
    return [(value is not None, value) for value in values]


def _parse_header(root):
    def get_field(key):
        return text_at(root, f"ReturnHeader990x/returnheader990x_part_i/{key}")

    name = get_field("BsnssNm_BsnssNmLn1Txt")
    state = get_field("USAddrss_SttAbbrvtnCd")
    tax_year = get_field("RtrnHdr_TxYr")
    return {
        "ein": get_field("ein"),
        "name": titled(name),
        "state": state and state.upper(),
        "city": titled(get_field("USAddrss_CtyNm")),
        "tax_year": int(tax_year) if re.fullmatch("[0-9]{4}", tax_year or "") else None,
        "fiscal_year": parse_year(get_field("RtrnHdr_TxPrdEndDt")),
        "dba": name,
    }


def _parse_officer(position, node):
    person = text_at(node, "PrsnNm") or text_at(node, "BsnssNmLn1Txt")
    compensation = {
        name: number(text_at(node, key))
        for name, key in fields.COMPENSATION_KEYS.items()
    }
    return {
        "officer_no": position,
        "person": titled(person),
        "title": titled(text_at(node, "TtlTxt")),
        **compensation,
    }


def parse_return(xml_text):
    """Parse one XML return into a dict of its status and extracted fields."""
    null_record = dict.fromkeys(
        ("form", "failed_sections", *HEADER_NAMES, *AMOUNT_NAMES, *CHECKBOX_NAMES)
    )
    try:
        root = ElementTree.fromstring(xml_text.removeprefix("\N{BYTE ORDER MARK}"))
    except ElementTree.ParseError:
        return null_record | {"status": "rejected", "failed_sections": "xml"}
    for node in root.iter():
        node.tag = node.tag.rpartition("}")[2]
    version = re.match("[0-9]{4}", root.get("returnVersion", ""))
    if not version or int(version[0]) < 2013:
        return null_record | {"status": "unsupported"}

    form = next(
        (form for form in SECTIONS if root.find(f"IRS{form}") is not None), None
    )
    missing_sections = ",".join(
        section
        for section in SECTIONS.get(form, ())
        if root.find(f"IRS{form}/{section}") is None
    )
    checkbox_labels = {"true": "Yes", "1": "Yes", "false": "No", "0": "No"}
    return {
        "root": root,
        "status": (
            "header_only" if not form else "rejected" if missing_sections else "full"
        ),
        "form": form,
        "failed_sections": missing_sections or None,
        **_parse_header(root),
        **{
            field.name: number(text_at(root, field.path.get(form)))
            for field in fields.FINANCIAL_FIELDS
        },
        **{
            field.name: checkbox_labels.get(text_at(root, field.path.get(form)))
            for field in fields.GOVERNANCE_FIELDS + fields.AUDIT_FIELDS
        },
        "officers": [
            _parse_officer(*indexed_node)
            for indexed_node in enumerate(
                root.findall("IRS990ScheduleJ/SkdJRltdOrgOffcrTrstKyEmpl")
            )
        ],
    }


@cache
def parse_single_files(data_dir):
    """Return every standalone XML file with its object id and parsed fields."""
    return [
        file
        | {"object_id": file["file_path"].split("/")[-1].split("_")[0]}
        | parse_return(file["xml_text"])
        for file in read_table_records(data_dir, "filing_files")
    ]


def filter_by_status(returns, *statuses):
    return [row for row in returns if row["status"] in statuses]


@cache
def archives(data_dir):
    """Return every archive with its top-level documents keyed by object id (None if it is not a valid ZIP)."""

    def extract_documents(content):
        if not zipfile.is_zipfile(io.BytesIO(content)):
            return {"names": [], "documents": None}
        archive = zipfile.ZipFile(io.BytesIO(content))
        ids = (
            match[1]
            for name in archive.namelist()
            if (match := re.fullmatch(r"([^/]*)_public\.xml", name))
        )
        return {
            "names": set(archive.namelist()),
            "documents": {key: archive.read(f"{key}_public.xml") for key in ids},
        }

    return [
        archive | extract_documents(archive["file_bytes"])
        for archive in read_table_records(data_dir, "filing_archives")
    ]


def select_archived_copies(data_dir, before=datetime.max):
    """Return one (source, text) per filing year and object id from the archives that landed before ``before``.

    Duplicates resolve to the archive whose name sorts last.
    """
    return {
        (archive["filing_year"], object_id): (archive["archive_name"], content.decode())
        for archive in sorted(
            archives(data_dir), key=lambda archive: archive["archive_name"]
        )
        if archive["landed_at"] < before
        for object_id, content in (archive["documents"] or {}).items()
    }


def select_single_file_copies(data_dir):
    """Return one (source, text) per filing year and object id, from the standalone file whose path sorts last."""
    return {
        (file["filing_year"], file["object_id"]): (file["file_path"], file["xml_text"])
        for file in sorted(
            parse_single_files(data_dir), key=lambda file: file["file_path"]
        )
    }


def get_matched_index_rows(data_dir, years):
    return [
        row
        for row in run_sql(data_dir, loads_sql.MATCHED_INDEX).to_pylist()
        if row["filing_year"] in years
    ]


def find(copies, row):
    """Look up an index row's document in its filing year, then the previous one; return (found_in, source, text)."""
    for found_in, year in (
        ("current", row["filing_year"]),
        ("previous", row["filing_year"] - 1),
    ):
        if (year, row["object_id"]) in copies:
            return found_in, *copies[year, row["object_id"]]
    return "missing", None, None


def offered(data_dir, copies, years):
    """Yield a load's candidate rows, before the target table's column limits are checked."""
    document_columns = (*HEADER_NAMES[1:-1], *AMOUNT_NAMES, *CHECKBOX_NAMES, "status")
    for row in get_matched_index_rows(data_dir, years):
        found_in, _, text = find(copies, row)
        if (
            found_in != "missing"
            and (document := parse_return(text))["status"] != "rejected"
        ):
            yield row | {name: document[name] for name in document_columns} | {
                "create_dt": datetime(2024, 9, 30)
            }


def get_loaded_rows(data_dir, copies, years):
    """Return the rows a load writes: the candidates within the target's string length and amount limits."""
    return [
        row
        for row in offered(data_dir, copies, years)
        if all(len(value) <= 100 for value in row.values() if isinstance(value, str))
        and all(abs(row[name] or 0) < 10**12 for name in AMOUNT_NAMES)
    ]


def get_latest_amendments(rows):
    """Return the latest amendment for each organisation and tax period."""
    sorted_rows = sorted(
        rows,
        key=lambda row: nulls_first_key(
            row["return_id"], row["filing_year"], row["object_id"]
        ),
    )
    return {
        (row["org_id"], row["tax_period"]): row
        for row in sorted_rows
        if row["tax_period"] is not None
    }

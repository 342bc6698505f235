"""XML paths and parsers for the fields of a return.

Paths are ``<schedule>/<section>/<key>``, relative to the root. To extract another value, add a ``Field``.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from almoner.functions.dates import period_year
from almoner.functions.numbers import parse_integer
from almoner.functions.text import clean_code, empty_to_null, title_case, parse_checkbox

FULL_FORM = "990"
SHORT_FORM = "990EZ"
FOUNDATION_FORM = "990PF"
FIRST_SUPPORTED_VERSION = 2013

# The schedule that identifies each form type; the first one present takes precedence.
SCHEDULES = {FULL_FORM: "IRS990", SHORT_FORM: "IRS990EZ", FOUNDATION_FORM: "IRS990PF"}

# Required sections for each form whose financials are extracted. A return missing any of them is rejected.
REQUIRED_SECTIONS = {
    FULL_FORM: ("part_i", "part_vi", "part_ix", "part_x", "part_xii"),
    SHORT_FORM: ("ez_part_i", "ez_part_ii"),
}


@dataclass(frozen=True)
class Field:
    """An output column, defined by its XML path (shared or per form) and the function that parses its text."""

    name: str
    path: str | Mapping[str, str]
    read: Callable[[Column], Column] = empty_to_null

    def all_paths(self) -> list[str]:
        """Return the field's XML paths across all forms."""
        return [self.path] if isinstance(self.path, str) else list(self.path.values())


def normalize_name(text: Column) -> Column:
    """Convert a name or place to title case, returning null for an empty string."""
    return title_case(empty_to_null(text))


def _parse_state(text: Column) -> Column:
    return clean_code(empty_to_null(text))


def _parse_year(text: Column) -> Column:
    return F.when(text.rlike(r"^[0-9]{4}\z"), parse_integer(text, "int"))


def _amount_fields(
    full_section: str,
    short_section: str | None,
    keys: Mapping[str, tuple[str, str | None]],
) -> list[Field]:
    def build_paths(full_key: str, short_key: str | None) -> dict[str, str]:
        locations = {
            FULL_FORM: (full_section, full_key),
            SHORT_FORM: (short_section, short_key),
        }
        return {
            form: f"{SCHEDULES[form]}/{section}/{key}"
            for form, (section, key) in locations.items()
            if key
        }

    return [
        Field(name, build_paths(*key_pair), parse_integer)
        for name, key_pair in keys.items()
    ]


_HEADER_PATH = "ReturnHeader990x/returnheader990x_part_i"

HEADER = [
    Field("ein", f"{_HEADER_PATH}/ein"),
    Field("name", f"{_HEADER_PATH}/BsnssNm_BsnssNmLn1Txt", normalize_name),
    Field("state", f"{_HEADER_PATH}/USAddrss_SttAbbrvtnCd", _parse_state),
    Field("city", f"{_HEADER_PATH}/USAddrss_CtyNm", normalize_name),
    Field("tax_year", f"{_HEADER_PATH}/RtrnHdr_TxYr", _parse_year),
    Field("fiscal_year", f"{_HEADER_PATH}/RtrnHdr_TxPrdEndDt", period_year),
    Field("dba", f"{_HEADER_PATH}/BsnssNm_BsnssNmLn1Txt"),
]

# Each amount maps to (full form key, short form key); None means the short form has no such field.
SUMMARY_FIELDS = _amount_fields(
    "part_i",
    "ez_part_i",
    {
        "total_rev": ("CYTtlRvnAmt", "TtlRvnAmt"),
        "total_exp": ("CYTtlExpnssAmt", "TtlExpnssAmt"),
        "net_assets": ("NtAsstsOrFndBlncsEOYAmt", "NtAsstsOrFndBlncsEOYAmt"),
        "grants_contrbtns": ("CYCntrbtnsGrntsAmt", "CntrbtnsGftsGrntsEtcAmt"),
        "service_rev": ("CYPrgrmSrvcRvnAmt", "PrgrmSrvcRvnAmt"),
        "invstmnt_income": ("CYInvstmntIncmAmt", "InvstmntIncmAmt"),
        "other_rev": ("CYOthrRvnAmt", "OthrRvnTtlAmt"),
        "salaries_exp": ("CYSlrsCmpEmpBnftPdAmt", "SlrsOthrCmpEmplBnftAmt"),
        "grants_paid_exp": ("CYGrntsAndSmlrPdAmt", "GrntsAndSmlrAmntsPdAmt"),
        "tot_fundraising_exp": ("CYTtlFndrsngExpnsAmt", "SpclEvntsDrctExpnssAmt"),
        "other_exp": ("CYOthrExpnssAmt", "OthrExpnssTtlAmt"),
        "num_staff": ("TtlEmplyCnt", None),
    },
)
BALANCE_SHEET_FIELDS = _amount_fields(
    "part_x",
    "ez_part_ii",
    {
        "un_net_assets": ("UnrstrctdNtAssts_EOYAmt", None),
        "total_assets": ("TtlAssts_EOYAmt", "Frm990TtlAssts_EOYAmt"),
        "total_liabilities": ("TtlLblts_EOYAmt", "SmOfTtlLblts_EOYAmt"),
        "cash_boy": ("CshNnIntrstBrng_BOYAmt", "CshSvngsAndInvstmnts_BOYAmt"),
        "cash_eoy": ("CshNnIntrstBrng_EOYAmt", "CshSvngsAndInvstmnts_EOYAmt"),
        "savings_boy": ("SvngsAndTmpCshInvst_BOYAmt", None),
        "savings_eoy": ("SvngsAndTmpCshInvst_EOYAmt", None),
        "grants_receivable": ("PldgsAndGrntsRcvbl_EOYAmt", None),
        "accts_receivable": ("AccntsRcvbl_EOYAmt", None),
        "investments": ("InvstmntsPrgrmRltd_EOYAmt", "CshSvngsAndInvstmnts_EOYAmt"),
        "land_bldg_equip": ("LndBldgEqpCstOrOthrBssAmt", "LndAndBldngs_EOYAmt"),
    },
)
EXPENSE_FIELDS = _amount_fields(
    "part_ix", None, {"depreciation": ("DprctnDpltn_TtlAmt", None)}
)
FINANCIAL_FIELDS = SUMMARY_FIELDS + BALANCE_SHEET_FIELDS + EXPENSE_FIELDS

GOVERNANCE_FIELDS = [
    Field(
        "conflict_int",
        {FULL_FORM: "IRS990/part_vi/CnflctOfIntrstPlcyInd"},
        parse_checkbox,
    ),
    Field(
        "disclose_int",
        {FULL_FORM: "IRS990/part_vi/AnnlDsclsrCvrdPrsnInd"},
        parse_checkbox,
    ),
    Field(
        "monitor_complnce",
        {FULL_FORM: "IRS990/part_vi/RglrMntrngEnfrcInd"},
        parse_checkbox,
    ),
    Field(
        "diversion_assets",
        {FULL_FORM: "IRS990/part_vi/MtrlDvrsnOrMssInd"},
        parse_checkbox,
    ),
]
AUDIT_FIELDS = [
    Field(
        "audit_req", {FULL_FORM: "IRS990/part_xii/FdrlGrntAdtRqrdInd"}, parse_checkbox
    ),
    Field(
        "audit_done",
        {FULL_FORM: "IRS990/part_xii/FdrlGrntAdtPrfrmdInd"},
        parse_checkbox,
    ),
]

# The compensation schedule (Schedule J) contains one element per officer.
PAY_SCHEDULE = "IRS990ScheduleJ"
OFFICER_ELEMENT = "SkdJRltdOrgOffcrTrstKyEmpl"
OFFICER_PATH = f"{PAY_SCHEDULE}/{OFFICER_ELEMENT}"
PERSON_NAME = "PrsnNm"
BUSINESS_NAME = "BsnssNmLn1Txt"
OFFICER_TITLE = "TtlTxt"

# Officer compensation from the filing organisation (_org) and from related organisations (_rel).
COMPENSATION_KEYS = {
    "base_org": "BsCmpnstnFlngOrgAmt",
    "base_rel": "CmpnstnBsdOnRltdOrgsAmt",
    "bonus_org": "BnsFlngOrgnztnAmnt",
    "bonus_rel": "BnsRltdOrgnztnsAmt",
    "other_org": "OthrCmpnstnFlngOrgAmt",
    "other_rel": "OthrCmpnstnRltdOrgsAmt",
    "defer_org": "DfrrdCmpnstnFlngOrgAmt",
    "defer_rel": "DfrrdCmpRltdOrgsAmt",
    "nontax_ben_org": "NntxblBnftsFlngOrgAmt",
    "nontax_ben_rel": "NntxblBnftsRltdOrgsAmt",
    "total_org": "TtlCmpnstnFlngOrgAmt",
    "total_rel": "TtlCmpnstnRltdOrgsAmt",
    "prev_rep_org": "CmpRprtPrr990FlngOrgAmt",
    "prev_rep_rel": "CmpRprtPrr990RltdOrgsAmt",
}

_FIELDS_BY_NAME = {
    field.name: field
    for field in HEADER + FINANCIAL_FIELDS + GOVERNANCE_FIELDS + AUDIT_FIELDS
}


def get_fields(*names: str) -> list[Field]:
    """Look up standard fields by name. Requesting fewer fields makes parsing cheaper."""
    return [_FIELDS_BY_NAME[name] for name in names]


def get_field_names(fields: list[Field]) -> list[str]:
    """Return the output column names of the fields."""
    return [field.name for field in fields]

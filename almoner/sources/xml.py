"""Parse XML text in a single pass with Spark, into a struct containing only the requested elements."""

import re
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

_CORRUPT, _OWN_TEXT = "_corrupt_record", "_VALUE"
_PARSER_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "ignoreNamespace": "true",
}

_ENDS_WITH_ROOT_PATTERN = r"^\uFEFF?(?:<\?xml[^>]*>)?\s*<([^\s/>!?]++)[^>]*(?<!/)>[^/]*+(?:/(?!\1>)[^/]*+)*+/\1>\s*\z"
_PROLOG = r"(?s)^\uFEFF?(?>\s+|<\?.*?\?>|<!--.*?-->|<!DOCTYPE[^\[>]*(?:\[.*?\]\s*)?>)*+"
_MARKUP = r"""(?s)<!\[CDATA\[.*?]]>|<!--.*?-->|<\?.*?\?>|<(?:[^<>"']++|"[^"]*+"|'[^']*+')*+>"""

_CDATA = r"!\[CDATA\[(?s:.*?)]]>"
_PREFIX = r"(?:[^\s/>=:<]++:)?+"
_ATTRIBUTE_VALUE = r"""\s*+=\s*+(?:"[^"]*+"|'[^']*+')"""
# \G resumes from the previous match to find subsequent attributes in the same tag.
_BEFORE_ATTRIBUTE = rf"(?:<[^\s/>!?]++|\G{_ATTRIBUTE_VALUE})(?>\s++[^\s/>=]++{_ATTRIBUTE_VALUE})*?\s++{_PREFIX}"


def _disambiguate_field_names(names: Iterable[str]) -> dict[str, str]:
    """Map names to case-insensitively unique field names by repeating the nth case variant of a name n times."""
    case_variants: dict[str, list[str]] = {}
    for name in dict.fromkeys(names):
        case_variants.setdefault(name.lower(), []).append(name)
    return {
        name: name + name.removeprefix("_") * n
        for group in case_variants.values()
        for n, name in enumerate(group)
    }


def xml_schema(
    values: Collection[str],
    sections: Collection[str] = (),
    repeated: Collection[str] = (),
) -> StructType:
    """Build a schema from case-sensitive, slash-separated paths relative to the root element.

    A final segment ``_name`` denotes an attribute. ``values`` are read as text. ``sections`` are
    only checked for presence. Elements at a ``repeated`` path become arrays.
    """
    tree: dict = {}
    for path in [*values, *sections]:
        node = tree
        for step in path.split("/"):
            node = node.setdefault(step, {})
    field_names = _disambiguate_field_names(
        step for path in [*sections, *values] for step in path.split("/")
    )

    def build_type(node: dict, path: str) -> DataType:
        if path in sections or (node and path in values):
            node = node | {_OWN_TEXT: {}}
        types = {
            step: build_type(child, f"{path}/{step}".lstrip("/"))
            for step, child in node.items()
        }
        fields = [
            StructField(
                field_names.get(step, step), types[step], metadata={"step": step}
            )
            for step in types
        ]
        element_type = StructType(fields) if fields else StringType()
        return ArrayType(element_type) if path in repeated else element_type

    return build_type(tree | {_CORRUPT: {}}, "")


def _iter_named_fields(data_type: DataType) -> Iterator[StructField]:
    element_type = (
        data_type.elementType if isinstance(data_type, ArrayType) else data_type
    )
    for field in element_type if isinstance(element_type, StructType) else ():
        if field.name not in (_CORRUPT, _OWN_TEXT):
            yield from (field, *_iter_named_fields(field.dataType))


def _alternation_pattern(names: Iterable[str]) -> str:
    """Build a regex matching any of the names, grouped by first character to limit backtracking."""
    groups = groupby(sorted(names), lambda name: name[0])
    branches = (
        f"{re.escape(first)}(?:{'|'.join(re.escape(name[1:]) for name in group)})"
        for first, group in groups
    )
    return f"(?:{'|'.join(branches)})"


def _repeat_element_name(text: Column, name: str, times: int) -> Column:
    return F.regexp_replace(
        text,
        rf"<(?:({_CDATA})|(/?+{_PREFIX})({name})(?=[\s/>]))",
        "<$1$2" + "$3" * times,
    )


def _repeat_attribute_name(text: Column, name: str, times: int) -> Column:
    return F.regexp_replace(
        text,
        rf"(<{_CDATA})|({_BEFORE_ATTRIBUTE})({name})(?=\s*=)",
        "$1$2" + "$3" * times,
    )


def _disambiguate_name_case(text: Column, schema: StructType) -> Column:
    """Rename elements and attributes that differ from a requested name only by case.

    This is needed because ``from_xml`` is case-insensitive in a default session.
    """
    elements, attributes = {}, {}
    for field in _iter_named_fields(schema):
        name = field.metadata["step"].removeprefix("_")
        if name:
            (attributes if field.name.startswith("_") else elements)[name] = (
                field.name.count(name)
            )

    def rename_variants(
        text: Column,
        repeat_counts: dict[str, int],
        repeat_name: Callable[[Column, str, int], Column],
    ) -> Column:
        text = repeat_name(
            text,
            rf"(?!{_alternation_pattern(repeat_counts)}[\s/>=])(?iu:{_alternation_pattern(repeat_counts)})",
            max(repeat_counts.values()) + 1,
        )
        for name, times in repeat_counts.items():
            text = repeat_name(text, re.escape(name), times) if times > 1 else text
        return text

    if attributes:
        # Fast path: a lookbehind from each equals sign rules out most documents much faster than scanning their tags.
        names_pattern = "|".join(map(re.escape, attributes))
        may_have_case_variant = text.rlike(
            rf"=(?:(?<=\s=)|(?<=(?iu:{names_pattern})=)(?<!\s(?:{names_pattern})=))"
        )
        needs_renaming = may_have_case_variant | F.lit(max(attributes.values()) > 1)
        text = F.when(
            needs_renaming, rename_variants(text, attributes, _repeat_attribute_name)
        ).otherwise(text)
    return rename_variants(text, elements, _repeat_element_name) if elements else text


def _has_no_trailing_content(text: Column) -> Column:
    """Check that no content follows the root element, since ``from_xml`` stops parsing there.

    A regex handles the common case. The few remaining documents are reparsed inside a wrapper
    element, which must contain exactly one child element and no text.
    """
    wrapped = F.concat(
        F.lit("<whole-document>"),
        F.regexp_replace(text, _PROLOG, ""),
        F.lit("</whole-document>"),
    )
    wrapper = F.from_xml(
        wrapped,
        f"xs_any array<string>, {_OWN_TEXT} string, {_CORRUPT} string",
        _PARSER_OPTIONS,
    )
    has_single_root = (
        wrapper[_CORRUPT].isNull()
        & wrapper[_OWN_TEXT].isNull()
        & F.array_size(wrapper["xs_any"]).eqNullSafe(1)
    )
    return F.when(text.rlike(_ENDS_WITH_ROOT_PATTERN), True).otherwise(has_single_root)


def _has_stray_cdata_end(text: Column) -> Column:
    """Check for ``]]>`` in character data, which XML forbids but ``from_xml`` accepts."""
    return F.when(
        text.contains("]]>"), F.regexp_replace(text, _MARKUP, " ").contains("]]>")
    ).otherwise(False)


def parse_xml(df: DataFrame, text: str, schema: StructType) -> DataFrame:
    """Parse the ``text`` column into ``doc`` and add a ``well_formed`` flag. Malformed XML never fails the job."""
    passes_syntax_checks = _has_no_trailing_content(
        F.col(text)
    ) & ~_has_stray_cdata_end(F.col(text))
    document = F.from_xml(
        _disambiguate_name_case(F.col(text), schema), schema, _PARSER_OPTIONS
    )
    parse_result = F.struct(
        document.alias("doc"), passes_syntax_checks.alias("well_formed")
    )
    # The generator blocks predicate pushdown. With a plain projection, Catalyst would repeat the parse in every filter.
    parsed_df = df.select("*", F.inline(F.array(parse_result)))
    is_parsed = F.col("doc").isNotNull() & F.col("doc")[_CORRUPT].isNull()
    return parsed_df.withColumn("well_formed", is_parsed & F.col("well_formed"))


def get_element(path: str, parent: str = "doc") -> Column:
    """Return the parsed element at a slash-separated path of field names, or null if it is absent."""
    return F.col(".".join([parent, *(f"`{step}`" for step in path.split("/"))]))


def get_element_text(schema: StructType, path: str) -> Column:
    """Return the trimmed text directly inside an element. ``path`` must be one of the schema's ``values``."""
    data_type, names = schema, []
    for step in path.split("/"):
        [field] = (field for field in data_type if field.metadata["step"] == step)
        data_type, names = field.dataType, [*names, field.name]
    return get_element(
        "/".join([*names, _OWN_TEXT] if isinstance(data_type, StructType) else names)
    )

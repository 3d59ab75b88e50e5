"""Parse and serialize JSON documents."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_fields(body: Column | str, schema: str) -> Column:
    """Parse the top-level JSON fields in ``schema``; values of the wrong type become null."""
    return from_json(body, schema, _STRICT_JSON_OPTIONS)


def validate_json_object(body_col: str) -> Column:
    """Return a struct with the top-level ``error``; null unless the body is one valid JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the
    body is parsed as the first element of an array and must be followed by a sentinel element.
    """
    wrapped = concat(lit('{"items":['), col(body_col), lit(',{"end of body":"here"}]}'))
    schema = (
        "items array<struct<error: string, `end of body`: string>>, unreadable string"
    )
    parsed = from_json(
        wrapped,
        schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "unreadable"},
    )

    def extract_body(envelope: Column) -> Column:
        has_sentinel = get(envelope["items"], 1)["end of body"] == "here"
        return when(
            envelope["unreadable"].isNull() & has_sentinel, get(envelope["items"], 0)
        )

    return transform(array(parsed), extract_body)[0]


def json_object_sql(**fields: str) -> str:
    """Build SQL that serializes the fields as a JSON object, keeping nulls at every depth."""
    return f"to_json({struct_sql(**fields)}, map('ignoreNullFields', 'false'))"


def struct_sql(**fields: str) -> str:
    """Build a ``named_struct`` expression from the given fields."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
        + ")"
    )


def ordered_list_sql(record: str, order: str, where: str = "true") -> str:
    """Build an aggregate that collects a group's records, sorted by the columns in ``order``."""
    entry = f"named_struct('place', struct({order}), 'record', {record})"
    return f"sort_array(collect_list(if({where}, {entry}, NULL))).record"


def block_sql(record: str, order: str) -> list[str]:
    """Build aggregates for one block of a large array: its JSON ``block_text`` and ``block_size``.

    Blocks are sorted and serialized in parallel, so ``blocked_object_sql`` only concatenates them.
    """
    json_array = (
        f"to_json({ordered_list_sql(record, order)}, map('ignoreNullFields', 'false'))"
    )
    return [f"btrim({json_array}, '[]') AS block_text", "count(*) AS block_size"]


def blocked_object_sql(list_field: str, **fields: str) -> str:
    """Build an aggregate for a JSON object containing ``fields`` followed by ``list_field``.

    The ``list_field`` array is the concatenation of all blocks, ordered by ``block``.
    """
    prefix = f"trim(TRAILING ']}}' FROM {json_object_sql(**fields, **{list_field: 'array()'})})"
    return f"{prefix} || array_join({ordered_list_sql('block_text', 'block')}, ',') || ']}}'"


def document_or_error(document: str = "document") -> Column:
    """Return the response body: ``{"error": ...}`` if ``error`` is set, otherwise the document."""
    return expr(f"if(error IS NULL, {document}, {json_object_sql(error='error')})")

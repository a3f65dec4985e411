"""DuckDB SQL helpers shared by the per-domain ``expected_sql`` modules.

Those modules define a reference query for each job over views named after the input tables,
favouring clarity over scalability. The tests compare job output against these queries.
"""

INTEGER_PATTERN = "-?[0-9]+"
NUMBER_PATTERN = r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?"


def decode_utf8(blob: str) -> str:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return f"try(decode({blob}))"


def try_parse_json(text: str) -> str:
    """Parse text as JSON, returning null unless it is a single complete value."""
    return f"CASE WHEN json_valid({text}) THEN {text}::JSON END"


def deduplicate_json_keys(doc: str, key_func: str = "") -> str:
    """Deduplicate a JSON object's keys, keeping the last value (DuckDB uses the first).

    ``key_func`` names a SQL function to apply to the keys first. Non-object input yields null.
    """
    members = f"SELECT {key_func}(key) AS name, arg_max(value, id) AS last FROM json_each({doc})"
    members += " WHERE key IS NOT NULL GROUP BY name"
    deduplicated = f"(SELECT json_group_object(name, last) FROM ({members}))"
    return f"CASE WHEN json_type({doc}) = 'OBJECT' THEN coalesce({deduplicated}, '{{}}') END"


def json_text(doc: str, path: str, *types: str) -> str:
    """Extract a value as text if its DuckDB JSON type is in ``types`` (default: ``VARCHAR``)."""
    type_list = ", ".join(f"'{name}'" for name in types or ("VARCHAR",))
    return f"CASE WHEN json_type({doc}, '$.{path}') IN ({type_list}) THEN {doc} ->> '$.{path}' END"


def json_scalar(doc: str, path: str) -> str:
    """Extract a JSON string or number as text."""
    return json_text(doc, path, "VARCHAR", "BIGINT", "UBIGINT", "DOUBLE")


def json_integer(doc: str, path: str, sql_type: str = "BIGINT") -> str:
    return f"try_cast({json_text(doc, path, 'BIGINT', 'UBIGINT')} AS {sql_type})"


def json_number(doc: str, path: str, sql_type: str = "DOUBLE") -> str:
    return (
        f"try_cast({json_text(doc, path, 'BIGINT', 'UBIGINT', 'DOUBLE')} AS {sql_type})"
    )


def json_boolean(doc: str, path: str) -> str:
    return f"CAST({json_text(doc, path, 'BOOLEAN')} AS BOOLEAN)"


def try_parse_integer(text: str, sql_type: str = "BIGINT") -> str:
    is_integer = f"regexp_full_match({text}, '{INTEGER_PATTERN}')"
    return f"CASE WHEN {is_integer} THEN try_cast({text} AS {sql_type}) END"


def try_parse_double(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{NUMBER_PATTERN}') THEN try_cast({text} AS DOUBLE) END"


def epoch_to_timestamp(epoch: str, micros_per_unit: int) -> str:
    """Convert an epoch value to a UTC timestamp, or null if outside the years 1 to 9999."""
    micros = f"({epoch})::HUGEINT * {micros_per_unit}"
    is_in_range = f"{micros} BETWEEN -62135596800000000 AND 253402300799999999"
    return f"CASE WHEN {is_in_range} THEN make_timestamp(({micros})::BIGINT) END"


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO 8601 instant as a UTC timestamp."""
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[-+]\d\d(:?\d\d)?)"
    parsed = f"make_timestamp(epoch_us(try_cast({text} AS TIMESTAMPTZ)))"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {parsed} END"


def floor_to_multiple(number: str, step: int) -> str:
    """Round a number down to the nearest multiple of ``step``."""
    return f"({number} - (({number} % {step}) + {step}) % {step})"


def window_start_ms(timestamp: str, size_ms: int) -> str:
    """Return the start of the window containing ``timestamp``, in epoch milliseconds."""
    return f"{floor_to_multiple(f'epoch_us({timestamp})', size_ms * 1000)} // 1000"


def file_lines_query(path_pattern: str) -> str:
    """Build a query for the numbered, non-empty lines of landed files matching ``path_pattern``."""
    return rf"""
        SELECT * FROM (
            SELECT file_path, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
            FROM (SELECT file_path, string_split_regex(decode(file_bytes), '\r?\n') AS lines
                  FROM landed_files WHERE regexp_full_match(file_path, '{path_pattern}')))
        WHERE line != ''"""

import json
from collections import Counter, defaultdict

from millrace.operators.profiling import JSON_TYPES, field_types
from tests.support import create_df, rows

JSON_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}


def walk_json_paths(value, path):
    if path is not None and value is not None:
        yield path, JSON_TYPE_NAMES[type(value)]
    if isinstance(value, dict):
        for name, member in value.items():
            yield from walk_json_paths(
                member, name if path is None else f"{path}.{name}"
            )
    elif isinstance(value, list):
        for element in value:
            yield from walk_json_paths(element, f"{path}[]")


def test_field_types_match_recursive_traversal(spark):
    deeply_nested = "leaf"
    for _ in range(10):
        deeply_nested = {"d": [deeply_nested]}
    documents = [
        {"a": 1, "list": [1, -2.5e-9, "x", None, [True, {}], []], "gone": None},
        {"a": 'quote " and \\": 12', "A": False, "n12": {"": {"x": 0}, 'q"1': "\\"}},
        {"a": {"b": "long " * 20_000}, "a.b": 3},
        *[{"a": f"text {number}"} for number in range(5)],
        deeply_nested,
        {},
    ]
    counts_by_path = defaultdict(Counter)
    for document in documents:
        for path, json_type in walk_json_paths(document, None):
            counts_by_path[path][json_type] += 1
    json_rows = [
        ("k", json.dumps(document, separators=(",", ":"))) for document in documents
    ]
    assert rows(
        field_types(
            create_df(spark, "key string, text string", json_rows), ["key"], "text"
        )
    ) == [
        (
            "k",
            path,
            *(type_counts[json_type] for json_type in JSON_TYPES),
            len(type_counts) > 1,
        )
        for path, type_counts in sorted(counts_by_path.items())
    ]

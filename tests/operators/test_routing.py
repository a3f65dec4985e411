import pytest

from millrace.operators import routing
from tests.support import create_df, rows

TOPICS = [
    "a",
    "a/",
    "a/1",
    "a//p",
    "a/1/p",
    "a/1/p/raw",
    "A/1/p",
    "ab/1/p",
    "a.b",
    "axb",
]


def topics(spark, names):
    return create_df(spark, "topic string", [(name,) for name in names])


@pytest.mark.parametrize(
    ("subscription", "expected"),
    [
        ("a/+/p", ["a//p", "a/1/p"]),
        ("a/#", ["a", "a/", "a/1", "a//p", "a/1/p", "a/1/p/raw"]),
        ("+/1/p/#", ["a/1/p", "a/1/p/raw", "A/1/p", "ab/1/p"]),
        ("a.b", ["a.b"]),
        ("#", TOPICS),
    ],
)
def test_subscribe_returns_matching_topics(spark, subscription, expected):
    matched_df = routing.subscribe(topics(spark, TOPICS), subscription)
    assert [name for (name,) in rows(matched_df)] == sorted(expected)


@pytest.mark.parametrize("subscription", ["a/#/p", "a+/p"])
def test_subscribe_rejects_misplaced_wildcards(spark, subscription):
    with pytest.raises(ValueError, match="wildcard"):
        routing.subscribe(topics(spark, TOPICS), subscription)


def test_route_by_regex_requires_full_match_and_replaces_once(spark):
    topics_df = topics(spark, ["db.person", "heartbeat.db.person"])
    assert rows(
        routing.route_by_regex(topics_df, r"db\.(.*)", "priv.$1"), "out_topic"
    ) == [
        ("heartbeat.db.person",),
        ("priv.person",),
    ]
    assert rows(routing.route_by_regex(topics_df, ".*", "$0.v1"), "out_topic")[0] == (
        "db.person.v1",
    )


def test_route_by_field_keeps_only_allowlisted_values(spark):
    # Synthetic payloads; the last one is intentionally truncated.
    payloads = [
        '{"a":{"b":"yes"}}',
        '{"a":{"b":"YES"}}',
        '{"b":"yes"}',
        None,
        '{"a":{"b":"yes"}',
    ]
    records_df = create_df(
        spark, "payload string", [(payload,) for payload in payloads]
    )
    routed_df = routing.route_by_field(records_df, "payload", "a.b", ["yes"])
    assert rows(routed_df) == [(payloads[0], "yes")]


def test_route_by_template_rejects_null_and_empty_values(spark):
    events_df = create_df(spark, "kind string", [("Moved ",), ("",), (None,)])
    routed_df = routing.route_by_template(events_df, "kind", "priv.{}.event.v1")
    assert rows(routed_df.filter("rejection IS NULL"), "out_topic") == [
        ("priv.Moved .event.v1",)
    ]


def test_route_by_condition_uses_first_matching_branch(spark):
    numbers_df = create_df(spark, "n int", [(None,), (0,), (5,), (50,)])
    routed_df = routing.route_by_condition(
        numbers_df, {"large": "n > 10", "positive": "n > 0"}
    )
    assert rows(routed_df) == [(5, "positive"), (50, "large")]

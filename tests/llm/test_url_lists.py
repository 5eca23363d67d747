"""Captures against dated lists. All hosts, users and passwords are made up for the tests."""

import random
import re
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tests.comparing import collect_row_counts
from tests.helpers import get_query_plan
from tests.llm.corpus import table
from tideload.llm import urls
from tideload.llm.url_lists import ACTIONS, apply_url_rules, validity_intervals

CAPTURES_SCHEMA = "page_id bigint, url string, fetched_at timestamp_ntz"
ENTRIES_SCHEMA = "pattern string, action string, effective_at timestamp_ntz"
MICROSECOND_IN_DAYS = 1 / 86_400_000_000


def day(offset: float | None) -> datetime | None:
    return None if offset is None else datetime(2024, 3, 25) + timedelta(days=offset)


def convert_days_to_timestamps(rows):
    return [(*row[:-1], day(row[-1])) for row in rows]


URL_LIST_ENTRIES = [
    ("bad.example", "block", 10),
    ("BAD.example.", "Block", 10),
    ("bad.example", "remove", 20),
    ("*.bad.example", "block", 30),
    ("https://bad.example/ok/", "allow", 15),
    ("tie.example", "allow", 1),
    ("tie.example", "block", 1),
    ("0.2.1", "block", 1),
    ("192.0.2.7", "block", 1),
    ("x.example/adult", "block", 1),
    ("x.example/caf%C3%A9+1", "block", 1),
    ("xn--bcher-kva.example", "block", 1),
    ("forum.example/?t=5", "block", 1),
    (None, "block", 1),
    ("odd.example", None, 1),
    ("odd.example", "frown", 1),
    ("odd.example", "block", None),
]
CASES = [
    ("http://bad.example", 10 - MICROSECOND_IN_DAYS, False, None),
    ("http://bad.example", 10, True, "bad.example"),
    ("http://bad.example", 10, True, "bad.example"),
    ("http://bad.example", 20 - MICROSECOND_IN_DAYS, True, "bad.example"),
    ("http://bad.example", 20, False, None),
    ("HTTPS://me:pw@A.b.Bad.Example.:8080/x?y#z", 9000, True, "bad.example"),
    ("http://notbad.example/bad.example", 12, False, None),
    ("http://bad.example@good.example/?u=a@bad.example", 12, False, None),
    ("http://bad.example/ok/page", 12, True, "bad.example"),
    ("http://www.bad.example//ok?page", 16, False, "bad.example/ok"),
    ("http://bad.example/okay", 16, True, "bad.example"),
    ("bad.example" + "/long" * 20_000, 16, True, "bad.example"),
    ("http://tie.example", 2, True, "tie.example"),
    ("http://192.0.2.1/", 2, False, None),
    ("http://192.0.2.7/", 2, True, "192.0.2.7"),
    ("http://x.example/%61dult/1", 2, True, "x.example/adult"),
    ("http://%78.example\\./a//%2e%2E/../../adult", 2, True, "x.example/adult"),
    ("http://x.example/./adult", 2, True, "x.example/adult"),
    ("http://x.example/adult%2F1/100%", 2, False, None),
    ("http://x.example/café+1", 2, True, "x.example/café+1"),
    ("http://bad.example/ok/../evil", 16, True, "bad.example"),
    ("http://www.BÜCHER。example", 2, True, "xn--bcher-kva.example"),
    ("http://forum.example?t=%35#top", 2, True, "forum.example?t=5"),
    ("http://forum.example/?t=6", 2, False, None),
    ("http://forum.example/other?t=5", 2, False, None),
    ("http://odd.example", 2, False, None),
    ("http://bad.example", None, False, None),
    ("", 12, False, None),
    (None, 12, False, None),
]


def test_builds_validity_intervals_from_entries(spark):
    intervals_df = validity_intervals(
        table(spark, ENTRIES_SCHEMA, convert_days_to_timestamps(URL_LIST_ENTRIES[:7]))
    )
    assert collect_row_counts(intervals_df) == {
        ("bad.example", "block", day(10), day(20)): 1,
        ("bad.example", "block", day(30), None): 1,
        ("bad.example/ok", "allow", day(15), None): 1,
        ("tie.example", "block", day(1), None): 1,
    }


def test_applies_rules_in_effect_at_fetch_time(spark):
    captures_df = table(
        spark,
        CAPTURES_SCHEMA,
        convert_days_to_timestamps(
            (page_id, *case[:2]) for page_id, case in enumerate(CASES)
        ),
    )
    captures_df = captures_df.withColumns({"at": F.lit("mine"), "rule": F.lit("old")})
    result_df = apply_url_rules(
        captures_df,
        table(spark, ENTRIES_SCHEMA, convert_days_to_timestamps(URL_LIST_ENTRIES)),
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_query_plan(result_df)
    )
    actual = collect_row_counts(result_df, "page_id", "at", "blocked", "rule")
    assert actual == {
        (page_id, "mine", *case[2:]): 1 for page_id, case in enumerate(CASES)
    }


def test_skewed_host_with_long_rule_history_matches_reference(spark, no_broadcast):
    rng = random.Random(7)
    hosts = ["hot.example"] * 5 + ["a.hot.example", "b.example"]
    entries = [tuple(map(rng.choice, (hosts, ACTIONS, range(900)))) for _ in range(600)]
    entries.append(("hot.example", "block", -20_000))
    captures = [
        (page_id, rng.choice(hosts), rng.randrange(-9, 999)) for page_id in range(900)
    ]

    def is_blocked(url: str, fetch_day: int) -> bool:
        for rule in (url, url.partition(".")[2]):
            history = [
                (t, ACTIONS.index(a))
                for r, a, t in entries
                if r == rule and t <= fetch_day
            ]
            if history and (action := ACTIONS[max(history)[1]]) != "remove":
                return action == "block"
        return False

    input_dfs = table(
        spark, CAPTURES_SCHEMA, convert_days_to_timestamps(captures)
    ), table(spark, ENTRIES_SCHEMA, convert_days_to_timestamps(entries))
    expected = {
        (page_id, is_blocked(url, fetch_day)): 1 for page_id, url, fetch_day in captures
    }
    assert (
        collect_row_counts(apply_url_rules(*input_dfs), "page_id", "blocked")
        == expected
    )


def test_encodes_unicode_hosts_as_punycode(spark):
    rng = random.Random(4)
    labels = ["ü" + "".join(rng.choices("ab-1éжя日本😀", k=n % 40)) for n in range(200)]
    labels_df = table(spark, "label string", [(label[::-1],) for label in labels])
    for label, host in labels_df.select(
        "label", urls.host(F.concat("label", F.lit(".org")))
    ).collect():
        assert host == f"xn--{label.encode('punycode').decode()}.org"


def test_handles_empty_url_list_or_captures(spark):
    captures_df = table(spark, CAPTURES_SCHEMA, [(1, "http://bad.example", day(12))])
    assert collect_row_counts(
        apply_url_rules(captures_df, table(spark, ENTRIES_SCHEMA, [])), "blocked"
    ) == {(False,): 1}
    assert (
        apply_url_rules(
            captures_df.limit(0),
            table(spark, ENTRIES_SCHEMA, convert_days_to_timestamps(URL_LIST_ENTRIES)),
        ).collect()
        == []
    )

"""All URLs, embedded credentials and list entries in this module are synthetic test data."""

from __future__ import annotations

import posixpath
from datetime import datetime, timedelta
from random import Random

from shelflife.llm.url_lists import ACTIONS, classify_captures, build_validity_intervals
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, get_physical_plan, to_sorted_tuples

ENTRY_SCHEMA = "pattern string, action string, effective_at timestamp_ntz, expires_at timestamp_ntz, reason string"
CAPTURE_SCHEMA = "page_id long, url string, fetched_at timestamp_ntz"


def day_timestamp(day_offset: int) -> datetime:
    return datetime(2025, 1, 1) + timedelta(days=day_offset)


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("A.test.", "block", day_timestamp(1), None, "spam"),
        ("a.test", "block", day_timestamp(1), None, "spam"),
        ("a.test", "allow", day_timestamp(1), None, "loses the tie"),
        ("http://a.test/", "remove", day_timestamp(3), None, None),
        ("a.test", "block", day_timestamp(5), day_timestamp(7), None),
        ("a.test", "allow", day_timestamp(9), None, "appeal"),
        ("b.test/x//y/", "block", day_timestamp(2), day_timestamp(9), "cut short"),
        ("b.test/x/y", "block", day_timestamp(4), day_timestamp(4), "never in force"),
        (None, "block", day_timestamp(1), None, None),
        ("c.test", None, day_timestamp(1), None, None),
        ("c.test", "ban", day_timestamp(1), None, None),
        ("c.test", "block", None, None, None),
    ]
    assert to_sorted_tuples(
        build_validity_intervals(make_df(spark, entries, ENTRY_SCHEMA))
    ) == [
        ("a.test", day_timestamp(1), day_timestamp(3), "block", "spam"),
        ("a.test", day_timestamp(5), day_timestamp(7), "block", None),
        ("a.test", day_timestamp(9), None, "allow", "appeal"),
        ("b.test/x/y", day_timestamp(2), day_timestamp(4), "block", "cut short"),
    ]


def test_classifies_edge_case_captures(spark):
    entries = [
        ("a.test", "block", day_timestamp(1), day_timestamp(3), None),
        ("www.a.test/ok", "allow", day_timestamp(0), None, None),
    ]
    cases = [
        (1, "https://a.test", day_timestamp(1), "block"),
        (1, "https://a.test", day_timestamp(1), "block"),
        (2, "https://a.test", day_timestamp(3), "unlisted"),
        (3, " HTTP://me:x@WWW.A.Test.:8080/ok/page?q#f", day_timestamp(2), "allow"),
        (4, "//www.a.test/%6Fk", day_timestamp(2), "allow"),
        (5, "www.a.test/okay", day_timestamp(2), "block"),
        (6, "https://nota.test/a.test", day_timestamp(2), "unlisted"),
        (7, "https://a.test@other.test/", day_timestamp(2), "unlisted"),
        (
            8,
            "https://" + "x." * 20_000 + "a.test" + "/y" * 20_000,
            day_timestamp(2),
            "block",
        ),
        (9, None, day_timestamp(2), "undecidable"),
        (10, "", day_timestamp(2), "undecidable"),
        (11, "https://a.test", None, "undecidable"),
        (None, "https://a.test/%zz", day_timestamp(2), "block"),
    ]
    captures_df = with_conflicting_columns(
        make_df(spark, [case[:3] for case in cases], CAPTURE_SCHEMA),
        "visit",
        "entry",
        "verdict",
        "_salt",
    )
    classified_df = classify_captures(
        captures_df,
        with_conflicting_columns(make_df(spark, entries, ENTRY_SCHEMA), "valid_to"),
    )
    result_df = classified_df.select(
        "page_id", "url", "fetched_at", "verdict", "visit", "entry", "_salt"
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (*case, "mine", "mine", "mine") for case in cases
    )
    assert "Python" not in get_physical_plan(classified_df)


def test_normalises_paths_before_matching(spark):
    entries = [
        (pattern, "block", day_timestamp(1), None, None)
        for pattern in ("a.test/forum", "a.test/c++")
    ]
    cases = [
        ("https://a.test/./forum", "block"),
        ("https://a.test/news/../forum/1", "block"),
        ("https://a.test/../../é/%2e%2E/forum", "block"),
        ("https://a.test/%66orum/100%", "block"),
        ("https://a.test/%66orum/%FF%-1", "block"),
        ("https://a.test\\forum\\1", "block"),
        ("https://a.test/c%2B%2B/", "block"),
        ("https://a.test/c%20%20", "unlisted"),
        ("https://a.test/forum/../news", "unlisted"),
        ("https://a.test/.../forum", "unlisted"),
        ("https://b.test/../a.test/forum", "unlisted"),
        ("https://b.test\\@a.test/forum", "unlisted"),
    ]
    captures_df = make_df(
        spark, [(1, url, day_timestamp(2)) for url, _ in cases], CAPTURE_SCHEMA
    )
    assert to_sorted_tuples(
        classify_captures(captures_df, make_df(spark, entries, ENTRY_SCHEMA)).select(
            "url", "verdict"
        )
    ) == to_sorted_tuples(cases)


def test_path_resolution_matches_posix_normpath(spark):
    rng = Random(2)
    segments = ["a", "b", "c", "..", "..", ".", "", "..."]
    paths = [
        "/./" + "/".join(rng.choices(segments, k=rng.randrange(12))) for _ in range(400)
    ]
    entries = [
        (f"{n}.test{path}", "block", day_timestamp(1), None, None)
        for n, path in enumerate(paths)
    ]
    expected = [
        (f"{n}.test{posixpath.normpath(path).rstrip('/')}",)
        for n, path in enumerate(paths)
    ]
    assert to_sorted_tuples(
        build_validity_intervals(make_df(spark, entries, ENTRY_SCHEMA)).select(
            "pattern"
        )
    ) == to_sorted_tuples(expected)


def test_classifies_crawler_trap_urls_even_when_trap_is_listed(spark):
    trap_url = "a.test" + "/x" * 200_000
    entries = [
        (trap_url, "block", day_timestamp(1), None, "trap"),
        ("a.test/forum", "allow", day_timestamp(1), None, "forum"),
    ]
    urls = [f"{trap_url}/y", f"{trap_url}/..", trap_url + "/.." * 200_000 + "/forum"]
    captures_df = make_df(
        spark,
        [(page_id, url, day_timestamp(2)) for page_id, url in enumerate(urls)],
        CAPTURE_SCHEMA,
    )
    classified_df = classify_captures(
        captures_df, make_df(spark, entries, ENTRY_SCHEMA)
    )
    assert to_sorted_tuples(classified_df.select("page_id", "reason")) == [
        (0, "trap"),
        (1, None),
        (2, "forum"),
    ]


def test_handles_empty_inputs(spark):
    captures_df = make_df(spark, [(1, "a.test", day_timestamp(1))], CAPTURE_SCHEMA)
    entries_df = make_df(spark, [], ENTRY_SCHEMA)
    assert to_sorted_tuples(
        classify_captures(captures_df, entries_df).select("verdict")
    ) == [("unlisted",)]
    assert classify_captures(captures_df.limit(0), entries_df).isEmpty()


def test_classification_matches_point_in_time_replay(spark):
    rng = Random(1)
    hosts = ["hot.a.test"] * 6 + ["a.test", "x.hot.a.test", "b.test"]
    paths = ["", "", "/p", "/p/q", "/r"]
    entries = [
        (
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(ACTIONS),
            day_timestamp(start_day),
            expires_at,
            f"entry {entry_id}",
        )
        for entry_id, start_day in enumerate(rng.choices(range(60), k=150))
        for expires_at in [
            rng.choice([None, day_timestamp(start_day + rng.randrange(6))])
        ]
    ]
    visits = [
        (rng.choice(hosts), rng.choice(paths), day_timestamp(rng.randrange(-2, 65)))
        for _ in range(1500)
    ]

    def get_expected_reason(host: str, path: str, fetched_at: datetime) -> str | None:
        latest_entries = {}
        for entry in sorted(
            entries,
            key=lambda e: (e[2], ACTIONS.index(e[1]), e[3] or datetime.max, e[4]),
        ):
            domain, *segments = entry[0].split("/")
            is_match = (
                f".{host}".endswith(f".{domain}")
                and path.split("/")[1:][: len(segments)] == segments
            )
            if is_match and entry[2] <= fetched_at:
                latest_entries[len(domain), len(segments)] = entry
        active_keys = [
            key
            for key, entry in latest_entries.items()
            if entry[1] != "remove" and fetched_at < (entry[3] or datetime.max)
        ]
        return latest_entries[max(active_keys)][4] if active_keys else None

    captures = [
        (page_id, f"https://{host}{path}?n={page_id}", fetched_at)
        for page_id, (host, path, fetched_at) in enumerate(visits)
    ]
    classified_df = classify_captures(
        make_df(spark, captures, CAPTURE_SCHEMA), make_df(spark, entries, ENTRY_SCHEMA)
    )
    assert to_sorted_tuples(classified_df.select("page_id", "reason")) == [
        (page_id, get_expected_reason(*visit)) for page_id, visit in enumerate(visits)
    ]

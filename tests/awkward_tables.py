"""Small input tables that cover the edge cases their schemas allow.

All data here, including the ids and the malformed payloads, is synthetic.
"""

import json
import random
from datetime import timedelta

from keelstream.functions.times import parse_utc
from tests.support import DAY, HORIZON, NOW, SECOND

MICROSECOND = timedelta(microseconds=1)
BATCHES = [-1, 2, 4, 5, 8, 9, 10, 30]
JSON_TOPICS = ["statuses", "installs"]
TOPICS = [
    *JSON_TOPICS,
    "impressions",
    "heartbeats",
    "",
    "007",
    'a/b="ü" %',
    "long" * 80,
]
GROUPS = ["archiver", "followers", "history", "billing", "monitor"]
HOT_DEVICE = "00000000"
DEVICES = ["", " ", "d", "D", "d ", "sp:1:", "é\U0001f600", 'q"\\\n\x1f', "x" * 2000]
DEVICES += [f"device-{number}" for number in range(25)]
APPS = ["", "a", "A", " a", "a,b", "007", "7", "～", "\U0001f600", "a/b=c"]
APPS += [f"app-{number}" for number in range(150)]

MALFORMED_STATUSES = [
    None,
    b"",
    b" ",
    b"null",
    b"[]",
    b"\xff\xfe",
    b'[{"user":{"id":1}}]',
    b'{"user":{"id":1}} trailing',
    b'{"user":{"id":1}}{"user":{"id":2}}',
    b'{"user":{"id":1,"followers_count":2},"text":"cut',
    b"{'user':{'id':1}}",
    b'{"user":null}',
    b'{"user":7}',
    b'{"user":[{"id":1}]}',
    b'{"User":{"id":1}}',
    b'{"reposted":{"user":{"id":1}}}',
    b'{"user":{"id":null,"followers_count":"x"}}',
    b'{"user":{"id":"7"}}',
    b'{"user":{"id":4.0}}',
    b'{"user":{"id":true}}',
    b'{"user":{"id":9223372036854775808}}',
    b'{"user":{"id":1,"followers_count":1e3}}',
    b'{"user":{"id":1,"followers_count":{}}}',
]
EDGE_CASE_BYTES = [
    None,
    b"",
    b"\xe9",
    b"a\xf0\x90\x80b",
    b"\xed\xa0\x80",
    "é\U0001f600".encode(),
]
ZONED_TIMES = [
    "2024-01-31T23:59:59Z",
    "2024-01-31T23:59:59.9999999+05:30",
    "2024-01-15T10:00:00.1234567891Z",
    "2023-02-01T00:00:00.900Z",
    "2023-02-01T00:00:01-00:00",
    "1969-12-31T23:59:59.9995Z",
    "2024-02-29T00:00:00-18:00",
    "2024-01-15T10:00:00+0530",
    "2024-01-15T10:00:00",
    "2024-01-15",
    "2023-02-29T00:00:00Z",
    "2024-01-15T24:00:00Z",
    "2024-01-15T10:00:60Z",
    "2024-01-15T10:00:00+18:01",
    "2024-01-15t10:00:00z",
    "2024-01-15T10:00:00Z\n",
    " 2024-01-15",
    "2024-01-15Z",
    "",
    None,
]
LOCAL_TIMES = [
    "2024-03-10 02:30:00.000",
    "2024-02-29 23:59:59.999",
    "1969-12-31 23:59:59.001",
    "2023-02-29 00:00:00.000",
    "2024-01-15 24:00:00.000",
    "2024-01-15 10:00:00",
    "2024-01-15 10:00:00.1234",
    "2024-01-15T10:00:00.000",
    "2024-01-15 10:00:00.000 ",
    "",
    None,
]
COUNTRIES = ["XAA", "xaa", "XbB", " XAA", "XA", "zzz", "", None]
BOUNDARY_TIMES = [
    parse_utc(f"2024-01-{day:02}") for day in (1, 4, 5, 10, 11, 18, 20, 25)
] + [NOW]
REPLY_CODES = ["OK", "NOT_CALLED", "\x00 OK\r\n", " OK", "ok", "", None]
NUMERIC_CODES = [
    "1",
    "0",
    "1",
    "0",
    "01",
    "-0",
    "-1",
    "+1",
    " 1",
    "1\n",
    "9" * 18,
    "9" * 19,
    None,
]


def generate_edge_case_tables(seed=1):
    rng = random.Random(seed)
    records = _log(rng)
    saved_offsets = _generate_saved_offsets(rng, records)
    return {
        "topic_records": records,
        "archived_records": _generate_archived_records(rng, records),
        "consumer_groups": _generate_consumer_groups(rng),
        "saved_offsets": saved_offsets,
        "offset_commits": _generate_offset_commits(rng, saved_offsets),
        "offset_nodes": _generate_znodes(),
        "user_followers": [(1, None), (2, 5), (-3, 0), (2**63 - 1, 1), (999, 9)],
        "install_postbacks": _add_duplicates(
            rng, [_generate_postback(rng, n) for n in range(-5, 500)]
        ),
        "device_history": _generate_history(rng),
        "history_lookups": _add_duplicates(
            rng, [_generate_lookup(rng, n) for n in range(-5, 400)]
        ),
        "store_replies": _add_duplicates(rng, _generate_replies(rng)),
        "country_codes": [("XAA", "XA"), ("XBB", "XB")],
    }


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rng.choice(rows)] * 30
    rng.shuffle(rows)
    return rows


def _near(rng, timestamps):
    return (
        rng.choice(timestamps) + rng.choice([0, 0, -1, 1, 999_999, 10**6]) * MICROSECOND
    )


def _random_device(rng):
    return rng.choice([HOT_DEVICE, rng.choice([None, *DEVICES]), rng.choice(DEVICES)])


def _random_app(rng):
    return rng.choice(rng.choice([[None, *APPS[:10]], APPS]))


def _random_payload(rng, topic):
    if topic == "statuses" and rng.random() < 0.65:
        user = {"id": rng.choice([1, 1, 1, 2, -3, 2**63 - 1, rng.randrange(10, 40)])}
        if rng.random() < 0.9:
            user["followers_count"] = rng.choice([None, -1, 0, 5, 2**40])
        created_at = rng.choice(["2024", "2025", "～", "\U0001f600", "", 2026, None])
        return json.dumps({"created_at": created_at, "user": user}, indent=1).encode()
    if topic == "installs" and rng.random() < 0.9:
        event = {
            "dev_id": rng.choice([_random_device(rng)] * 9 + [7]),
            "advertiser_app_store_id": _random_app(rng),
            "timestamp": rng.choice(
                rng.choice([ZONED_TIMES[:7], [*ZONED_TIMES, 1706745600]])
            ),
            "country": rng.choice([*COUNTRIES, 7]),
        }
        return json.dumps(event).encode()
    return rng.choice(MALFORMED_STATUSES if topic in JSON_TOPICS else EDGE_CASE_BYTES)


def _log(rng):
    """Generate topic records with continuity faults: late in JSON topics, from batch 5 in the rest."""
    rows = []
    first_faulty_batch = rng.choice(BATCHES[-2:])
    for topic in TOPICS:
        for partition in (0, 2, 10):
            offset = rng.choice([0, 2**32 - 5, 2**60])
            for batch_no in BATCHES[3:] if partition == 10 else BATCHES:
                is_contiguous = batch_no < (
                    first_faulty_batch if topic in JSON_TOPICS else 5
                )
                if not is_contiguous and rng.random() < 0.25:
                    continue
                offset += (
                    0 if is_contiguous else rng.choice([0, 0, -1, -4, -30, 3, 2**33])
                )
                for index in range(rng.randint(1, 14 if topic in JSON_TOPICS else 4)):
                    offset += rng.choice([0, 0, 0, 2]) if index else 0
                    sent_at = _near(
                        rng,
                        [NOW, NOW + 300 * SECOND, NOW - DAY, parse_utc("1970-01-01")],
                    )
                    value = _random_payload(rng, topic)
                    key = EDGE_CASE_BYTES[offset % len(EDGE_CASE_BYTES)]
                    rows.append(
                        (topic, partition, offset, key, value, sent_at, batch_no)
                    )
                    offset += 1
    return _add_duplicates(rng, rows)


def _generate_archived_records(rng, records):
    early_records = [row for row in records if row[-1] <= 2 and rng.random() < 0.8]
    return [
        (row[0], None if row[4] is None else row[4].decode(errors="replace"))
        for row in early_records
    ]


def _generate_consumer_groups(rng):
    return [("archiver", "statuses,,installs,statuses,007,unknown", 150)] + [
        (
            group,
            ",".join(
                rng.choices([*TOPICS, "Statuses", " installs"], k=rng.randint(0, 4))
            ),
            rng.choice([-1, 0, 7, 1000, 2**63 - 1]),
        )
        for group in [*GROUPS[1:], "", *(f"group-{number}" for number in range(25))]
    ]


def _generate_saved_offsets(rng, records):
    saved_offsets = {}
    for topic, partition, offset, *_, batch_no in sorted(
        records, key=lambda row: row[2]
    ):
        if batch_no == BATCHES[0]:
            saved_offsets.update(
                {(group, topic, partition): offset + 1 for group in GROUPS}
            )
    for topic, partition, offset, *_ in rng.sample(records, 250):
        key = (f"group-{rng.randrange(27)}", topic, rng.choice([partition] * 15 + [99]))
        saved_offsets[key] = offset + rng.choice([-1, -1, 0, 1, 1, -100, 100])
    return [(*key, offset) for key, offset in saved_offsets.items()]


def _generate_offset_commits(rng, saved_offsets):
    sampled_offsets = rng.sample(saved_offsets, 25)
    commits = []
    for commit_id in rng.sample(range(-100, 1000), 400):
        group, topic, partition, offset = rng.choice(
            [sampled_offsets[0], rng.choice(sampled_offsets)]
        )
        partition = rng.choice([partition] * 25 + [1, 1, None])
        offset = rng.choice([offset + rng.choice([-2, 0, 0, 1, 5])] * 25 + [None])
        committed_at = _near(rng, [NOW, NOW + 180 * SECOND, NOW + 360 * SECOND])
        commits.append((group, topic, partition, offset, commit_id, committed_at))
    return commits


def _generate_znodes():
    valid = [
        ("0", b"5"),
        ("00", b"+7"),
        ("-1", b"-0"),
        ("2147483647", b"0" * 30 + b"1"),
    ]
    malformed = [
        ("x", b"1"),
        ("2147483648", b"1"),
        ("1\n", b"1"),
        ("١", b"1"),
        ("1", None),
    ]
    malformed += [
        ("1", data) for data in (b"", b"1\n", b" 1", b"1.0", b"9" * 19, b"\xff", b"+")
    ]
    nodes = [(f"/consumers/g/offsets/t/{name}", data) for name, data in valid]
    for index, (name, data) in enumerate(malformed):
        nodes += [(f"/consumers/g/offsets/u{index}/{name}", data)]
        nodes += [(f"/consumers/g/offsets/u{index}/0", b"1")]
    ignored_paths = [
        "g/offsets/t",
        "g/offsets/t/",
        "g/offsets/t/0/x",
        "/offsets/t/0",
        "g/Offsets/t/0",
    ]
    return nodes + [(f"/consumers/{path}", b"bad") for path in ignored_paths]


def _generate_postback(rng, postback_id):
    timestamps = [
        *BOUNDARY_TIMES,
        *(boundary - HORIZON for boundary in BOUNDARY_TIMES),
        parse_utc("1970-01-01"),
    ]
    device = rng.choice(
        [_random_device(rng), _random_device(rng), f"rare-{rng.randrange(90)}"]
    )
    installed_at = rng.choice(
        [_near(rng, timestamps), NOW - rng.randrange(40 * 86_400) * SECOND]
    )
    return {
        "postback_id": postback_id,
        "dev_id": device,
        "advertiser_app_store_id": _random_app(rng),
        "timestamp": rng.choice([installed_at] * 20 + [None]),
        "received_at": _near(
            rng,
            [installed_at, installed_at + timedelta(hours=25), *BOUNDARY_TIMES[3:5]],
        ),
        "country": rng.choice(COUNTRIES),
        "device_time": rng.choice(ZONED_TIMES),
        "click_time": rng.choice(LOCAL_TIMES),
    }


def _generate_history(rng):
    rows = [(f"sp:1:{HOT_DEVICE}", APPS[5:130], None), ("no-prefix", ["a"], None)]
    for device in DEVICES[:-5] + [f"rare-{number}" for number in range(0, 120, 3)]:
        apps = [_random_app(rng) for _ in range(rng.choice([0, 1, 2, 4, 5, 9, 30]))]
        expiry = rng.choice(
            [
                None,
                _near(rng, BOUNDARY_TIMES),
                _near(rng, [NOW, BOUNDARY_TIMES[3] + HORIZON]),
            ]
        )
        rows.append((f"sp:1:{device}", apps, expiry))
    return rows


def _generate_lookup(rng, lookup_id):
    device = rng.choice(
        [_random_device(rng), _random_device(rng), f"rare-{rng.randrange(120)}"]
    )
    return (lookup_id, device, _random_app(rng), _near(rng, BOUNDARY_TIMES))


def _generate_replies(rng):
    rows = []
    for call_id in range(150):
        for attempt in rng.sample([0, 1, 2, 7], rng.randint(1, 3)):
            reply = [rng.choice(REPLY_CODES), *rng.choices(NUMERIC_CODES, k=3)]
            rows.append(
                {
                    "call_id": call_id,
                    "attempt": attempt,
                    "store_key": f"sp:1:{_random_device(rng)}",
                    "app_id": rng.choice(APPS[:20]),
                    "ttl_seconds": rng.choice([-5, 0, 1, 10**8]),
                    "started_at": _near(rng, BOUNDARY_TIMES[3:5]),
                    "duration_ms": rng.choice([None, -1, 2**40, rng.randrange(500)]),
                    "reply": rng.choice(
                        [None, reply[: rng.randrange(3)], reply, reply[:3]]
                    ),
                }
            )
    return rows

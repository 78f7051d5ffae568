"""Small, dense adversarial test tables with many dirty values. All data is synthetic.

Timestamps are coarse-grained so that ties and exact boundaries are common. They cluster around a leap day,
a year end and a daylight saving gap. The data is skewed, with one hot order and one hot province.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import (
    as_text,
    make_history_row,
    make_notification,
    request,
    format_timestamp,
)

DICTIONARY = [
    "# code name",
    "1 Ash",
    "2 Birch",
    "3\tBirch",
    "4  Empty",
    " 5 Shifted",
    "6",
    "",
    "7　Wide",
    "8 \U0001d538spen extra",
    "9 Ａlder ",
    "1 Ashen",
    "2 ",
]
PROVINCE_UPDATES = [
    (datetime(2024, 2, 25, 23, 30), "1 Ashford"),
    (datetime(2024, 3, 10, 2, 30), "1 Ashen"),
    (datetime(2024, 2, 29, 23), "2 Birch"),
    (datetime(2024, 2, 26), "2 Backdated"),
    (datetime(2024, 3, 1), "77 First"),
    (datetime(2024, 3, 1), "77 Second"),
    (datetime(2024, 3, 1), "3"),
    (datetime(2030, 1, 1), "9 Future"),
]

_BASE_TIMES = [
    datetime(2023, 12, 31, 22),
    datetime(2024, 2, 18, 22),
    datetime(2024, 2, 25, 22),
    datetime(2024, 2, 29, 22),
    datetime(2024, 3, 10, 0),
]
_CODES = ["1"] * 8 + [
    "2",
    "2",
    "3",
    "4",
    "8",
    "9",
    "77",
    "77",
    None,
    None,
    "null",
    "",
    "01",
    "Birch",
]
_FEES = [
    "10",
    "10.00",
    "1.0E1",
    "1.90",
    "-1.90",
    "50",
    " 50 ",
    "+20",
    "0",
    "-0",
    ".5",
    "199.995",
    "300",
]
_DIRTY_VALUES = {
    "serviceName": [
        None,
        "",
        "RECHARGENOTIFYREQ",
        "reChargeNotifyReq ",
        "SENDRECHARGEREQ",
        "statusQueryReq",
    ],
    "requestId": [
        None,
        "",
        "probe",
        "20240229",
        "202402292359",
        "20230229120000000x",
        "20240301240000000",
        "é" * 12,
    ],
    "receiveNotifyTime": [
        None,
        "",
        "20240301000001",
        "2024-03-01 00:00:01.500",
        "20240301000060000",
    ],
    "chargefee": [None, "", "abc", "NaN", "50,00", "¥50", "５０", "1e12", "12d"],
    "bussinessRst": [None, "", "0", "0000 ", "ERR gateway said no"],
}
_MALFORMED = [
    "",
    "   ",
    "{",
    "[]",
    "null",
    "plain text",
    '{"serviceName":"reChargeNotifyReq"} trailing',
]


def _events(rng: random.Random, orders: int) -> list[tuple[datetime, dict]]:
    """Generate (arrival time, record) pairs, sorted by arrival time."""
    events = []
    for order_index in range(orders):
        is_hot_key = rng.random() < 0.1
        start = rng.choice(_BASE_TIMES) + timedelta(
            seconds=rng.randrange(0, 4 * 3600, rng.choice([20, 300]))
        )
        start, suffix = (
            (_BASE_TIMES[3], "hot") if is_hot_key else (start, f"{order_index:04}")
        )
        common_fields = {
            "provinceCode": rng.choice(_CODES),
            "chargefee": rng.choice(_FEES),
        }
        failure_rate = 0.8 if start.hour == 23 else 0.2
        events += [
            (start, request(start, suffix, **common_fields))
            for _ in range(rng.choice([0, 1, 1, 1, 2]))
        ]
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
            latency_ms = rng.choice(
                [
                    -3601,
                    0,
                    3600,
                    60_000,
                    300_000,
                    300_001,
                    90_000_000,
                    rng.randrange(9000),
                ]
            )
            result_code = (
                rng.choice(["9999", "5040"]) if rng.random() < failure_rate else "0000"
            )
            record = make_notification(
                start, suffix, latency_ms, bussinessRst=result_code, **common_fields
            )
            if rng.random() < 0.15:
                record.update(
                    provinceCode=rng.choice(_CODES), chargefee=rng.choice(_FEES)
                )
            delay = timedelta(
                seconds=rng.choice([0, 0, 0, 2, 60, 4200, 86_400]),
                microseconds=rng.choice([0, 0, 1]),
            )
            events.append((start + timedelta(milliseconds=latency_ms) + delay, record))
    for _, record in events:
        for key, values in _DIRTY_VALUES.items():
            if rng.random() < 0.04:
                record[key] = rng.choice(values)
        if rng.random() < 0.02:
            record["requestId"] = f" {record['requestId']} "
    events.append(
        (
            _BASE_TIMES[0],
            make_notification(
                requestId=format_timestamp(datetime(1969, 12, 31, 23, 59, 59, 999000))
            ),
        )
    )
    events += rng.sample(events, len(events) // 20)
    return sorted(events, key=lambda event: event[0])


def _to_shuffled_json(rng: random.Random, record: dict) -> str:
    if rng.random() < 0.03:
        return rng.choice([*_MALFORMED, as_text(record)[:-1]])
    fields = {
        key: value
        for key, value in record.items()
        if value is not None or rng.random() < 0.5
    }
    if fields.get("chargefee") == "50":
        fields["chargefee"] = 50
    if rng.random() < 0.1:
        fields.update(
            basis={"chargefee": "1"}, hops=[1, 2], retried=True, ChargeFee=1.5
        )
    return json.dumps(
        dict(rng.sample(sorted(fields.items()), len(fields))),
        ensure_ascii=rng.random() < 0.5,
    )


def _generate_log_lines(
    rng: random.Random, events: list[tuple[datetime, dict]]
) -> list[tuple]:
    files: dict[str, list[tuple[datetime, str]]] = {}
    for arrived_at, record in events:
        if rng.random() < 0.97:
            files.setdefault(f"{arrived_at:%Y%W}-{rng.randrange(2)}.json", []).append(
                (arrived_at, _to_shuffled_json(rng, record))
            )
    file_arrival_times = {name: lines[-1][0] for name, lines in files.items()}
    largest_file = max(files, key=lambda name: len(files[name]))
    lines = files[largest_file]
    variants = {
        "again.json": lines,
        "cut.json": lines[:40],
        "cut-again.json": lines[:40],
        "swapped.json": [lines[0], lines[2], lines[1], *lines[3:]],
        "longer.json": [*lines, lines[0]],
    }
    files.update(variants)
    file_arrival_times.update(dict.fromkeys(variants, file_arrival_times[largest_file]))
    rows = [
        (name, file_arrival_times[name], line)
        for name, lines in files.items()
        for _, line in lines
    ]
    return [(index * 9973 - 50_000, *row) for index, row in enumerate(rows)]


def generate_adversarial_tables(seed: int, orders: int = 700) -> dict[str, list[tuple]]:
    """Generate rows for the five tables. Topic messages are in arrival order; the other tables are shuffled."""
    rng = random.Random(seed)
    events = _events(rng, orders)
    history = [
        make_history_row(index, record, arrived_at)
        for index, (arrived_at, record) in enumerate(events)
        if rng.random() < 0.9
    ]
    history += rng.sample(history, len(history) // 10)
    messages = []
    for offset, (message_id, (arrived_at, record)) in enumerate(
        zip(rng.sample(range(10**6), len(events)), events)
    ):
        payload = (
            rng.choice([None, f"\r\n{as_text(record)}\n"])
            if rng.random() < 0.02
            else _to_shuffled_json(rng, record)
        )
        messages.append(
            (message_id, rng.choice([0, 0, 0, 1, 7]), offset * 211, arrived_at, payload)
        )
    tables = {
        "recharge_history": history,
        "log_lines": _generate_log_lines(rng, events),
        "province_lines": [
            (10 * index + 5, line) for index, line in enumerate(DICTIONARY)
        ],
        "province_updates": [
            (index, *update) for index, update in enumerate(PROVINCE_UPDATES)
        ],
    }
    return {
        "topic_messages": messages,
        **{name: rng.sample(rows, len(rows)) for name, rows in tables.items()},
    }
